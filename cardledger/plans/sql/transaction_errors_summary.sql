SELECT error, count(*) AS n_transactions FROM (
  SELECT DISTINCT r.*, trim(e.error) AS error
  FROM (SELECT DISTINCT * FROM card_txns WHERE errors IS NOT NULL) r,
       unnest(string_split(r.errors, ',')) AS e(error))
GROUP BY error
