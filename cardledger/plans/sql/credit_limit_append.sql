SELECT request_id, card_id, amount, spent_before, credit_limit FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY received_at, request_id) AS k FROM (
    SELECT r.request_id, r.received_at, r.card_id, r.amount, h.credit_limit,
           CAST(coalesce(h.opening_spent, 0) + coalesce(sum(coalesce(r.amount, 0)) OVER (
               PARTITION BY r.card_id ORDER BY r.received_at, r.request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(28,2)) AS spent_before
    FROM first_requests r LEFT JOIN card_history h ON r.card_id = h.card_id
    WHERE r.card_id IS NOT NULL)
  WHERE coalesce(spent_before + amount > credit_limit, false))
WHERE k = 1
