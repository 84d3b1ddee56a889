SELECT r.request_id, r.card_id, r.amount,
       CASE WHEN r.card_id IS NOT NULL THEN CAST(coalesce(h.opening_spent, 0) AS DECIMAL(28,2)) END AS spent_before,
       h.credit_limit,
       NOT coalesce(coalesce(h.opening_spent, 0) + r.amount > h.credit_limit, false) AS accepted
FROM first_requests r LEFT JOIN card_history h ON r.card_id = h.card_id
