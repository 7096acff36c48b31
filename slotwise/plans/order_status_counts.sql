-- Order-schedule pairs since the cutoff by scheduling class.
SELECT CASE WHEN s.order_id IS NULL THEN 'Pendente' WHEN s.status = 'ENTREGUE' THEN 'Entregue'
            WHEN s.delivery_at IS NOT NULL THEN 'Agendado' ELSE 'Outros' END AS status_class,
       count(*) AS n
FROM sales_orders o LEFT JOIN schedules s ON s.order_id = o.order_id
WHERE o.ordered_at >= TIMESTAMP '2026-01-01' GROUP BY 1
