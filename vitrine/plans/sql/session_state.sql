-- Current sessions folded from upserts, valid session events (replays count) and valid cart sets.
WITH u AS (
  SELECT regexp_replace(session_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS session_id, received_at AS t, 0 AS kind_order, seq,
         session_start AS start, regexp_replace(user_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS usr, session_end AS fin, regexp_replace(entry_surface, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS surface
  FROM session_upserts
), e AS (
  SELECT session_id, event_timestamp AS t, 1 AS kind_order, seq, event_timestamp AS start, user_id AS usr,
         CAST(NULL AS TIMESTAMPTZ) AS fin, source_surface AS surface
  FROM (SELECT seq, regexp_replace(event_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_id, regexp_replace(session_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS session_id,
         regexp_replace(user_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS user_id, event_timestamp, regexp_replace(event_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_type,
         regexp_replace(source_surface, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS source_surface, regexp_replace(product_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_id, rank_position
  FROM session_events) s WHERE coalesce(length(event_id), 0) > 0 AND event_timestamp IS NOT NULL AND coalesce(length(session_id), 0) > 0
    AND event_type IN ('product_view', 'click', 'detail_open', 'similar_item_click')
    AND source_surface IN ('home_feed', 'search_results', 'product_detail', 'similar_items', 'saved_items',
                           'saved_library', 'liked_library', 'cart')
    AND coalesce(rank_position >= 1, true)
), c AS (
  SELECT session_id, event_timestamp AS t, 2 AS kind_order, seq, event_timestamp AS start, user_id AS usr,
         CAST(NULL AS TIMESTAMPTZ) AS fin, 'cart' AS surface
  FROM (SELECT seq, regexp_replace(event_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_id, regexp_replace(session_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS session_id,
               regexp_replace(user_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS user_id, event_timestamp, regexp_replace(op, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op,
               regexp_replace(product_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_id, quantity FROM cart_events) x
  WHERE coalesce(length(event_id), 0) > 0 AND event_timestamp IS NOT NULL
    AND (coalesce(length(user_id), 0) > 0 OR coalesce(length(session_id), 0) > 0)
    AND op IN ('set', 'remove', 'clear')
    AND (op NOT IN ('set', 'remove') OR coalesce(length(product_id), 0) > 0)
    AND (op <> 'set' OR (quantity IS NOT NULL AND quantity BETWEEN 1 AND 99)) AND op = 'set' AND coalesce(length(session_id), 0) > 0
), touches AS (
  SELECT * FROM u UNION ALL SELECT * FROM e UNION ALL SELECT * FROM c
)
SELECT session_id,
       arg_max(usr, (t, kind_order, seq)) FILTER (WHERE coalesce(length(usr), 0) > 0) AS user_id,
       min(start) AS session_start,
       arg_max(fin, (t, kind_order, seq)) FILTER (WHERE fin IS NOT NULL) AS session_end,
       arg_max(surface, (t, kind_order, seq)) FILTER (WHERE coalesce(length(surface), 0) > 0) AS entry_surface,
       count(*) AS touches
FROM touches
WHERE coalesce(length(session_id), 0) > 0
GROUP BY session_id
