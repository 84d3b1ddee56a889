SELECT * FROM card_txns
ORDER BY id ASC NULLS FIRST, date ASC NULLS FIRST, client_id ASC NULLS FIRST, card_id ASC NULLS FIRST,
         amount ASC NULLS FIRST
LIMIT 5
