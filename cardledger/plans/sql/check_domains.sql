SELECT * FROM (
SELECT 'users' AS table_name, 'gender' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(gender) > 200, false)) AS n_rows FROM card_users
UNION ALL
SELECT 'users' AS table_name, 'address' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(address) > 200, false)) AS n_rows FROM card_users
UNION ALL
SELECT 'users' AS table_name, 'per_capita_income' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((per_capita_income IS NOT NULL AND (NOT coalesce(regexp_full_match(trim(replace(per_capita_income, '$', '')), '-?[0-9]+'), false) OR TRY_CAST(trim(replace(per_capita_income, '$', '')) AS INTEGER) IS NULL)), false)) AS n_rows FROM card_users
UNION ALL
SELECT 'users' AS table_name, 'yearly_income' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((yearly_income IS NOT NULL AND (NOT coalesce(regexp_full_match(trim(replace(yearly_income, '$', '')), '-?[0-9]+'), false) OR TRY_CAST(trim(replace(yearly_income, '$', '')) AS INTEGER) IS NULL)), false)) AS n_rows FROM card_users
UNION ALL
SELECT 'users' AS table_name, 'total_debt' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((total_debt IS NOT NULL AND (NOT coalesce(regexp_full_match(trim(replace(total_debt, '$', '')), '-?[0-9]+'), false) OR TRY_CAST(trim(replace(total_debt, '$', '')) AS INTEGER) IS NULL)), false)) AS n_rows FROM card_users
UNION ALL
SELECT 'cards' AS table_name, 'card_brand' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(card_brand) > 200, false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'cards' AS table_name, 'card_type' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(card_type) > 200, false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'cards' AS table_name, 'has_chip' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(has_chip) > 200, false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'cards' AS table_name, 'card_on_dark_web' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(card_on_dark_web) > 50, false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'cards' AS table_name, 'credit_limit' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((credit_limit IS NOT NULL AND (NOT coalesce(regexp_full_match(trim(replace(credit_limit, '$', '')), '-?[0-9]+'), false) OR TRY_CAST(trim(replace(credit_limit, '$', '')) AS INTEGER) IS NULL)), false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'cards' AS table_name, 'expires' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((expires IS NOT NULL AND NOT (coalesce(regexp_full_match(expires, '[0-9]{2}/[0-9]{4}'), false) AND try_strptime(expires, '%m/%Y') IS NOT NULL)), false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'cards' AS table_name, 'acct_open_date' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((acct_open_date IS NOT NULL AND NOT (coalesce(regexp_full_match(acct_open_date, '[0-9]{2}/[0-9]{4}'), false) AND try_strptime(acct_open_date, '%m/%Y') IS NOT NULL)), false)) AS n_rows FROM card_accounts
UNION ALL
SELECT 'transactions' AS table_name, 'use_chip' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(use_chip) > 200, false)) AS n_rows FROM card_txns
UNION ALL
SELECT 'transactions' AS table_name, 'merchant_city' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(merchant_city) > 200, false)) AS n_rows FROM card_txns
UNION ALL
SELECT 'transactions' AS table_name, 'merchant_state' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(merchant_state) > 50, false)) AS n_rows FROM card_txns
UNION ALL
SELECT 'transactions' AS table_name, 'zip' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(zip) > 200, false)) AS n_rows FROM card_txns
UNION ALL
SELECT 'transactions' AS table_name, 'amount' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((amount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(replace(amount, '$', '')), '-?[0-9]+(\.[0-9]{0,2})?'), false)), false)) AS n_rows FROM card_txns
UNION ALL
SELECT 'transactions' AS table_name, 'date' AS column_name, 'bad_type' AS rule, count(*) FILTER (WHERE coalesce((date IS NOT NULL AND NOT (coalesce(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) AND try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') IS NOT NULL)), false)) AS n_rows FROM card_txns
UNION ALL
SELECT 'fraud_labels' AS table_name, 'fraud_label' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE coalesce(length(fraud_label) > 50, false)) AS n_rows FROM clean_labels
) WHERE n_rows > 0
