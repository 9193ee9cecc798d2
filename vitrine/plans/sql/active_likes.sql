-- Currently active likes: valid rows, first seq per event id, newest toggle per actor and product.
WITH s AS (
  SELECT seq, regexp_replace(event_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_id, regexp_replace(session_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS session_id,
         regexp_replace(user_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS user_id, regexp_replace(product_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_id, event_timestamp, is_active
  FROM like_events
), v AS (
  SELECT * FROM s
  WHERE coalesce(length(event_id), 0) > 0 AND event_timestamp IS NOT NULL
    AND (coalesce(length(user_id), 0) > 0 OR coalesce(length(session_id), 0) > 0) AND coalesce(length(product_id), 0) > 0
), f AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), a AS (
  SELECT *, CASE WHEN coalesce(length(user_id), 0) > 0 THEN 'user:' || user_id ELSE 'session:' || session_id END AS actor_key
  FROM f
), l AS (
  SELECT * FROM a
  QUALIFY row_number() OVER (PARTITION BY actor_key, product_id ORDER BY event_timestamp DESC, seq DESC) = 1
)
SELECT actor_key, product_id, event_id, event_timestamp, session_id, user_id FROM l WHERE is_active
