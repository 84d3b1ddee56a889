SELECT column_name, data_type, non_null, n_rows FROM (
  SELECT unnest(['id','date','client_id','card_id','amount','use_chip','merchant_id','merchant_city',
                 'merchant_state','zip','mcc','errors']) AS column_name,
         unnest(['bigint','string','bigint','bigint','string','string','bigint','string','string','string',
                 'int','string']) AS data_type,
         unnest([count(id), count(date), count(client_id), count(card_id), count(amount), count(use_chip),
                 count(merchant_id), count(merchant_city), count(merchant_state), count(zip), count(mcc),
                 count(errors)]) AS non_null,
         count(*) AS n_rows
  FROM card_txns)
