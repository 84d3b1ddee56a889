SELECT t.merchant_id, l.merchant_city, l.merchant_state, l.zip, l.mcc, m.description, t.n_transactions, t.n_cards,
       t.total_amount, t.first_date, t.last_date
FROM (SELECT merchant_id, count(*) AS n_transactions, count(DISTINCT card_id) AS n_cards, sum(amount) AS total_amount,
             min(transaction_date) AS first_date, max(transaction_date) AS last_date
      FROM clean_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id) t
JOIN (SELECT * FROM clean_transactions
      QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY transaction_date DESC, transaction_id DESC) = 1) l
  ON l.merchant_id = t.merchant_id
LEFT JOIN clean_merchants m ON m.merchant_id = l.mcc
