WITH RECURSIVE ordered AS (
  SELECT r.request_id, r.card_id, r.amount, coalesce(h.opening_spent, 0) AS opening, h.credit_limit,
         row_number() OVER (PARTITION BY r.card_id ORDER BY r.received_at, r.request_id) AS k
  FROM first_requests r LEFT JOIN card_history h ON r.card_id = h.card_id
  WHERE r.card_id IS NOT NULL
),
fold AS (
  SELECT card_id, k, request_id, amount, credit_limit, CAST(opening AS DECIMAL(28,2)) AS spent_before,
         NOT coalesce(opening + amount > credit_limit, false) AS accepted
  FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.card_id, o.k, o.request_id, o.amount, o.credit_limit,
         CAST(f.spent_before + CASE WHEN f.accepted THEN coalesce(f.amount, 0) ELSE 0 END AS DECIMAL(28,2)),
         NOT coalesce(f.spent_before + CASE WHEN f.accepted THEN coalesce(f.amount, 0) ELSE 0 END + o.amount
                      > o.credit_limit, false)
  FROM fold f JOIN ordered o ON o.card_id = f.card_id AND o.k = f.k + 1
),
decisions AS (
  SELECT request_id, card_id, amount, spent_before, credit_limit, accepted FROM fold
UNION ALL
SELECT request_id, card_id, amount, CAST(NULL AS DECIMAL(28,2)), CAST(NULL AS INTEGER), true
FROM first_requests WHERE card_id IS NULL
)
SELECT r.transaction_date, coalesce(c.card_type, 'unknown') AS card_type,
       count(*) FILTER (WHERE d.accepted) AS accepted,
       count(*) FILTER (WHERE NOT d.accepted) AS declined,
       CAST(coalesce(sum(d.amount) FILTER (WHERE NOT d.accepted), 0) AS DECIMAL(28,2)) AS declined_amount
FROM decisions d JOIN first_requests r ON d.request_id = r.request_id
LEFT JOIN clean_cards c ON r.card_id = c.id
GROUP BY 1, 2 ORDER BY 1, 2
