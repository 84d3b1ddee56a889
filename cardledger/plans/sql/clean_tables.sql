-- Clean tables derived from the raw exports, as DuckDB CTEs (no leading WITH).
-- Every rule matches the cleaning jobs: exact repeats fold, invalid rows and
-- key conflicts are rejected, JSON entries keep the winning occurrence.
tx_rows AS (
  SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
         merchant_state, zip, mcc, errors, count(*) AS n_copies
  FROM card_txns GROUP BY ALL
),
tx_parsed AS (
  SELECT *,
    CASE WHEN coalesce(regexp_full_match(trim(date),
              '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
         THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS transaction_date,
    trim(replace(amount, '$', '')) AS amount_text
  FROM tx_rows
),
tx_reasoned AS (
  SELECT *,
    CASE WHEN transaction_date IS NULL THEN 'bad_date'
         WHEN transaction_date < DATE '2010-01-01' THEN 'date_before_2010'
         WHEN amount IS NOT NULL AND NOT regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]{0,2})?') THEN 'bad_amount'
    END AS row_reason,
    CAST(least(year(transaction_date), 2020) AS INTEGER) AS partition_year
  FROM tx_parsed
),
tx_classified AS (
  SELECT *,
    coalesce(row_reason,
             CASE WHEN sum(CASE WHEN row_reason IS NULL THEN 1 ELSE 0 END)
                       OVER (PARTITION BY id, partition_year) > 1 THEN 'repeated_key' END) AS reason
  FROM tx_reasoned
),
clean_transactions AS (
  SELECT CAST(id AS BIGINT) AS transaction_id, transaction_date, CAST(client_id AS BIGINT) AS client_id,
         CAST(card_id AS BIGINT) AS card_id, TRY_CAST(amount_text AS DECIMAL(18,2)) AS amount, use_chip,
         CAST(merchant_id AS BIGINT) AS merchant_id, merchant_city,
         coalesce(merchant_state, 'No State') AS merchant_state, coalesce(zip, 'No zip') AS zip,
         CAST(mcc AS INTEGER) AS mcc, partition_year
  FROM tx_classified WHERE reason IS NULL
),
u_rows AS (SELECT *, count(*) AS n_copies FROM card_users GROUP BY ALL),
u_reasoned AS (
  SELECT *,
    CASE WHEN (per_capita_income IS NOT NULL AND (NOT regexp_full_match(trim(replace(per_capita_income, '$', '')), '-?[0-9]+')
                 OR TRY_CAST(trim(replace(per_capita_income, '$', '')) AS INTEGER) IS NULL))
           OR (yearly_income IS NOT NULL AND (NOT regexp_full_match(trim(replace(yearly_income, '$', '')), '-?[0-9]+')
                 OR TRY_CAST(trim(replace(yearly_income, '$', '')) AS INTEGER) IS NULL))
           OR (total_debt IS NOT NULL AND (NOT regexp_full_match(trim(replace(total_debt, '$', '')), '-?[0-9]+')
                 OR TRY_CAST(trim(replace(total_debt, '$', '')) AS INTEGER) IS NULL))
         THEN 'bad_money' END AS row_reason
  FROM u_rows
),
u_classified AS (
  SELECT *,
    coalesce(row_reason, CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_key' END) AS reason
  FROM u_reasoned
),
clean_users AS (
  SELECT CAST(id AS BIGINT) AS id, current_age, retirement_age, birth_year, birth_month, gender, address,
         latitude, longitude,
         TRY_CAST(trim(replace(per_capita_income, '$', '')) AS INTEGER) AS per_capita_income,
         TRY_CAST(trim(replace(yearly_income, '$', '')) AS INTEGER) AS yearly_income,
         TRY_CAST(trim(replace(total_debt, '$', '')) AS INTEGER) AS total_debt,
         credit_score, num_credit_cards
  FROM u_classified WHERE reason IS NULL
),
c_rows AS (SELECT *, count(*) AS n_copies FROM card_accounts GROUP BY ALL),
c_first AS (
  SELECT *,
    CASE WHEN credit_limit IS NOT NULL AND (NOT regexp_full_match(trim(replace(credit_limit, '$', '')), '-?[0-9]+')
              OR TRY_CAST(trim(replace(credit_limit, '$', '')) AS INTEGER) IS NULL) THEN 'bad_money'
         WHEN (expires IS NOT NULL AND NOT (coalesce(regexp_full_match(expires, '[0-9]{2}/[0-9]{4}'), false)
                 AND try_strptime(expires, '%m/%Y') IS NOT NULL))
           OR (acct_open_date IS NOT NULL AND NOT (coalesce(regexp_full_match(acct_open_date, '[0-9]{2}/[0-9]{4}'), false)
                 AND try_strptime(acct_open_date, '%m/%Y') IS NOT NULL)) THEN 'bad_month'
         WHEN card_number IS NULL THEN 'null_card_number'
    END AS r1
  FROM c_rows
),
c_second AS (
  SELECT *,
    coalesce(r1, CASE WHEN count(*) OVER (PARTITION BY card_number) > 1 THEN 'repeated_card_number' END) AS r2
  FROM c_first
),
c_classified AS (
  SELECT *,
    coalesce(r2, CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_key' END) AS reason
  FROM c_second
),
clean_cards AS (
  SELECT CAST(id AS BIGINT) AS id, CAST(user_id AS BIGINT) AS user_id, card_brand, card_type,
         CAST(card_number AS BIGINT) AS card_number, CAST(try_strptime(expires, '%m/%Y') AS DATE) AS expires,
         cvv, has_chip, num_cards_issued, TRY_CAST(trim(replace(credit_limit, '$', '')) AS INTEGER) AS credit_limit,
         CAST(try_strptime(acct_open_date, '%m/%Y') AS DATE) AS acct_open_date, year_pin_last_changed,
         card_on_dark_web
  FROM c_classified WHERE reason IS NULL
),
label_entries AS (
  SELECT b.batch_id, b.received_at, e.id AS pos, e.key, e.value ->> '$' AS fraud_label,
         CASE WHEN regexp_full_match(e.key, '-?[0-9]+') THEN TRY_CAST(e.key AS BIGINT) END AS transaction_id
  FROM label_batches b, json_each(b.payload, '$.target') e
),
label_classified AS (
  SELECT *,
    CASE WHEN transaction_id IS NULL THEN 'bad_key'
         WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id, pos DESC) = 1 THEN NULL
         WHEN pos < max(pos) OVER (PARTITION BY transaction_id, batch_id) THEN 'superseded_in_document'
         ELSE 'repeated_key' END AS reason
  FROM label_entries
),
clean_labels AS (
  SELECT transaction_id, fraud_label FROM label_classified WHERE reason IS NULL
),
code_entries AS (
  SELECT f.file_id, f.published_at, e.id AS pos, e.key AS code, e.value ->> '$' AS description,
         CASE WHEN regexp_full_match(e.key, '[0-9]+') THEN TRY_CAST(e.key AS BIGINT) END AS merchant_id
  FROM mcc_code_files f, json_each(f.payload) e
),
code_classified AS (
  SELECT *,
    CASE WHEN merchant_id IS NULL THEN 'bad_key'
         WHEN row_number() OVER (PARTITION BY merchant_id ORDER BY published_at DESC, file_id DESC, pos DESC) = 1 THEN NULL
         ELSE 'superseded' END AS reason
  FROM code_entries
),
clean_merchants AS (
  SELECT merchant_id, description FROM code_classified WHERE reason IS NULL
),
first_requests AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, transaction_date NULLS FIRST,
                                 client_id NULLS FIRST, card_id NULLS FIRST, amount NULLS FIRST,
                                 use_chip NULLS FIRST, merchant_id NULLS FIRST, merchant_city NULLS FIRST,
                                 merchant_state NULLS FIRST, zip NULLS FIRST, mcc NULLS FIRST) AS rn
    FROM charge_requests) WHERE rn = 1
),
card_history AS (
  SELECT coalesce(s.card_id, c.id) AS card_id, coalesce(s.spent, 0) AS opening_spent, c.credit_limit
  FROM (SELECT card_id, sum(amount) AS spent FROM clean_transactions WHERE card_id IS NOT NULL GROUP BY card_id) s
  FULL OUTER JOIN clean_cards c ON s.card_id = c.id
)
