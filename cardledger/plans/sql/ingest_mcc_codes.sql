SELECT * FROM clean_merchants
