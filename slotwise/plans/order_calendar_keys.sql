-- Day, month and seven-day week keys of every order.
SELECT order_id, CAST(ordered_at AS DATE) AS order_day, strftime(ordered_at, '%d/%m') AS day_label,
       strftime(ordered_at, '%Y-%m') AS month_key,
       CAST(floor((dayofyear(ordered_at) - 1) / 7) + 1 AS INTEGER) AS week_no,
       'Semana ' || lpad(CAST(CAST(floor((dayofyear(ordered_at) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS week_label
FROM sales_orders
