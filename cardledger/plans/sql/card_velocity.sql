SELECT card_id, transaction_id, partition_year, charged_at, charges_in_window FROM (
  SELECT card_id, id AS transaction_id, partition_year,
         CAST(strptime(trim(date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS charged_at,
         count(*) OVER (PARTITION BY card_id ORDER BY epoch(CAST(strptime(trim(date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))
                        RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS charges_in_window
  FROM tx_classified WHERE reason IS NULL AND card_id IS NOT NULL)
WHERE charges_in_window >= 3
