SELECT * FROM clean_transactions WHERE transaction_date BETWEEN DATE '2014-01-01' AND DATE '2014-07-20'
