SELECT t.transaction_id, t.transaction_date, t.card_id, c.expires, t.amount
FROM clean_transactions t JOIN clean_cards c ON t.card_id = c.id
WHERE c.expires IS NOT NULL AND t.transaction_date > last_day(c.expires)
