-- Event pairs matching no (order, load), by cause.
WITH p AS (SELECT order_ref, load_ref, count(DISTINCT event_id) AS events FROM tracking_events GROUP BY 1, 2)
SELECT p.order_ref, p.load_ref, p.events,
       CASE WHEN EXISTS (SELECT 1 FROM sales_orders o WHERE CAST(o.order_id AS VARCHAR) = p.order_ref)
            THEN 'load_mismatch' ELSE 'order_unknown' END AS reason
FROM p
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE CAST(o.order_id AS VARCHAR) = p.order_ref
                                                 AND CAST(o.load_id AS VARCHAR) = p.load_ref)
