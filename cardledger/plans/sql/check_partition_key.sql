SELECT partition_year, transaction_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct FROM (
  SELECT CAST(least(year(transaction_date), 2020) AS INTEGER) AS partition_year, id AS transaction_id,
         (id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors) AS r
  FROM (SELECT *, CASE WHEN coalesce(regexp_full_match(trim(date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
         THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS transaction_date FROM card_txns)
  WHERE transaction_date >= DATE '2010-01-01')
GROUP BY 1, 2 HAVING count(*) > 1
