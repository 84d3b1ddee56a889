SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS refunded,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE)
         / CAST(nullif(sum(abs(amount)), 0) AS DOUBLE) AS refund_share
FROM clean_transactions GROUP BY 1 ORDER BY 1
