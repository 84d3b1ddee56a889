SELECT t.transaction_id, t.merchant_id FROM clean_transactions t
WHERE NOT EXISTS (SELECT 1 FROM clean_merchants m WHERE m.merchant_id = t.merchant_id)
