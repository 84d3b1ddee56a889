SELECT u.id, u.gender, u.address, c.card_number, c.card_type
FROM clean_users u JOIN clean_cards c ON u.id = c.user_id
