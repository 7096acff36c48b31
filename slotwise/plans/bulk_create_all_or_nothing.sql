-- All-or-nothing verdict of every bulk create request, later survivors sharing an order rejected.
WITH req AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id) AS dup FROM schedule_requests WHERE kind IN ('bulk_create')
  ) WHERE dup = 1
), f AS (
  SELECT *,
         list_filter(list_transform(string_split(order_ids, ','), lambda t: regexp_replace(t, '^[ \t]+|[ \t]+$', '', 'g')),
                     lambda t: t <> '') AS toks,
         regexp_replace(delivery_date, '^\s+|\s+$', '', 'g') AS d_s,
         regexp_replace(slot_start, '^\s+|\s+$', '', 'g') AS s_s,
         regexp_replace(slot_end, '^\s+|\s+$', '', 'g') AS e_s
  FROM req
), g AS (
  SELECT *,
         coalesce(len(toks) > 0 AND list_aggregate(list_transform(toks, lambda t: regexp_full_match(t, '[0-9]+')
                  AND TRY_CAST(t AS BIGINT) IS NOT NULL), 'bool_and'), false) AS list_ok,
         CASE WHEN regexp_full_match(d_s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(split_part(d_s, '-', 1) || '-' || lpad(split_part(d_s, '-', 2), 2, '0') || '-'
                            || lpad(split_part(d_s, '-', 3), 2, '0') AS DATE) END AS pday,
         regexp_full_match(s_s, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(s_s, ':', 1) AS INT) <= 23
           AND TRY_CAST(split_part(s_s, ':', 2) AS INT) <= 59 AS s_ok,
         regexp_full_match(e_s, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(e_s, ':', 1) AS INT) <= 23
           AND TRY_CAST(split_part(e_s, ':', 2) AS INT) <= 59 AS e_ok
  FROM f
), h AS (
  SELECT *,
         CASE WHEN delivery_date IS NULL OR d_s = '' OR slot_start IS NULL OR s_s = '' OR slot_end IS NULL OR e_s = ''
              THEN 'missing_field' WHEN pday IS NULL THEN 'bad_date' END AS field_reason,
         coalesce(s_ok AND e_ok, false) AS time_ok,
         hour(submitted_at) * 60 + minute(submitted_at) BETWEEN 1040 AND 1199 AS blackout
  FROM g
), items AS (
  SELECT h.*, CASE WHEN list_ok THEN CAST(u.t AS BIGINT) END AS order_id,
         CAST(CASE WHEN list_ok THEN u.pos ELSE 0 END AS INTEGER) AS position
  FROM h, LATERAL (SELECT unnest(CASE WHEN h.list_ok THEN h.toks ELSE [NULL] END) AS t,
                          unnest(generate_series(1, CASE WHEN h.list_ok THEN len(h.toks) ELSE 1 END)) AS pos) u
), facts AS (
  SELECT order_id AS o_id, customer_id, CAST(ordered_at AS DATE) AS order_day,
         CASE WHEN order_state = 'F' AND invoiced_at IS NOT NULL THEN CAST(invoiced_at AS DATE)
              ELSE CAST(ordered_at AS DATE) END AS base_day
  FROM sales_orders
), booked AS (SELECT DISTINCT order_id AS b_id FROM schedules),
j AS (
  SELECT items.*, facts.o_id IS NOT NULL AS found, facts.customer_id, facts.order_day, facts.base_day,
         booked.b_id IS NOT NULL AS has_s
  FROM items LEFT JOIN facts ON facts.o_id = items.order_id LEFT JOIN booked ON booked.b_id = items.order_id
)
, it AS (
  SELECT *, CASE WHEN list_ok THEN
              CASE WHEN NOT found THEN 'order_not_found' WHEN pday <= order_day THEN 'too_early'
                   WHEN NOT (is_admin OR customer_id = 120502) AND pday > base_day + 6 THEN 'too_late' END END AS item_reason
  FROM j
), per AS (
  SELECT request_id, any_value(submitted_at) AS submitted_at, any_value(list_ok) AS list_ok,
         any_value(field_reason) AS field_reason, any_value(time_ok) AS time_ok, any_value(blackout) AS blackout,
         coalesce(list_sort(list_distinct(list(order_id) FILTER (WHERE list_ok AND has_s))), []) AS booked,
         arg_min(item_reason, position) FILTER (WHERE item_reason IS NOT NULL) AS first_item_reason
  FROM it GROUP BY 1
), p1 AS (
  SELECT *, CASE WHEN NOT list_ok THEN 'bad_id_list' WHEN field_reason IS NOT NULL THEN field_reason
                 WHEN blackout THEN 'blackout' WHEN first_item_reason IS NOT NULL THEN first_item_reason
                 WHEN len(booked) > 0 THEN 'already_scheduled' WHEN NOT time_ok THEN 'bad_time'
                 ELSE 'accepted' END AS phase_reason
  FROM per
), s_items AS (
  SELECT DISTINCT it.request_id, it.submitted_at, it.order_id FROM it
  JOIN p1 ON p1.request_id = it.request_id AND p1.phase_reason = 'accepted'
), shared AS (
  SELECT a.request_id, list_sort(list_distinct(list(a.order_id))) AS shared
  FROM s_items a JOIN s_items b ON a.order_id = b.order_id
   AND (b.submitted_at < a.submitted_at OR (b.submitted_at = a.submitted_at AND b.request_id < a.request_id))
  GROUP BY 1
)
SELECT p1.request_id,
       CASE WHEN p1.phase_reason = 'accepted' AND shared.shared IS NOT NULL THEN 'batch_conflict' ELSE p1.phase_reason END AS reason,
       CASE WHEN p1.phase_reason = 'already_scheduled' THEN p1.booked
            WHEN p1.phase_reason = 'accepted' AND shared.shared IS NOT NULL THEN shared.shared ELSE [] END AS conflict_ids
FROM p1 LEFT JOIN shared ON shared.request_id = p1.request_id
