SELECT CASE WHEN partition_year >= 2020 THEN 'transactions_future'
            ELSE 'transactions_' || lpad(CAST(partition_year AS VARCHAR), 4, '0') END AS partition_name,
       count(*) AS n_rows
FROM clean_transactions GROUP BY 1
