-- Newest 24 stored events per session (valid rows, first seq per event id).
WITH s AS (
  SELECT seq, regexp_replace(event_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_id, regexp_replace(session_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS session_id,
         regexp_replace(user_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS user_id, event_timestamp, regexp_replace(event_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_type,
         regexp_replace(source_surface, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS source_surface, regexp_replace(product_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_id, rank_position
  FROM session_events
), stored AS (
  SELECT * FROM s WHERE coalesce(length(event_id), 0) > 0 AND event_timestamp IS NOT NULL AND coalesce(length(session_id), 0) > 0
    AND event_type IN ('product_view', 'click', 'detail_open', 'similar_item_click')
    AND source_surface IN ('home_feed', 'search_results', 'product_detail', 'similar_items', 'saved_items',
                           'saved_library', 'liked_library', 'cart')
    AND coalesce(rank_position >= 1, true)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, seq DESC) AS position
  FROM stored
)
SELECT session_id, CAST(position AS INTEGER) AS position, event_id, event_type, product_id, event_timestamp,
       source_surface
FROM ranked WHERE position <= 24
