SELECT * FROM clean_transactions
UNION ALL
SELECT r.request_id, r.transaction_date, r.client_id, r.card_id, r.amount, r.use_chip, r.merchant_id, r.merchant_city,
       r.merchant_state, r.zip, r.mcc, CAST(least(year(r.transaction_date), 2020) AS INTEGER)
FROM first_requests r
WHERE (r.transaction_date IS NULL OR r.transaction_date >= DATE '2010-01-01')
  AND NOT EXISTS (SELECT 1 FROM clean_transactions t
                  WHERE t.transaction_id = r.request_id
                    AND t.partition_year = least(year(r.transaction_date), 2020))
