SELECT unnest(['id','date','client_id','card_id','amount','use_chip','merchant_id','merchant_city',
                    'merchant_state','zip','mcc','errors']) AS column_name,
       unnest([count(*) - count(id), count(*) - count(date), count(*) - count(client_id),
               count(*) - count(card_id), count(*) - count(amount), count(*) - count(use_chip),
               count(*) - count(merchant_id), count(*) - count(merchant_city),
               count(*) - count(merchant_state), count(*) - count(zip), count(*) - count(mcc),
               count(*) - count(errors)]) AS n_nulls
FROM card_txns
