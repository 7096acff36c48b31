-- Per order month since the cutoff: pairs, pairs with a planned date, pairs marked delivered.
SELECT strftime(o.ordered_at, '%Y-%m') AS month_key, strftime(min(o.ordered_at), '%b/%Y') AS month_label,
       count(*) AS orders, count(s.delivery_at) AS scheduled,
       count(*) FILTER (WHERE s.status = 'ENTREGUE') AS delivered
FROM sales_orders o LEFT JOIN schedules s ON s.order_id = o.order_id
WHERE o.ordered_at >= TIMESTAMP '2026-01-01' GROUP BY 1
