-- Current carts: per item, the last set after its last removal and its actor's last clear.
WITH s AS (
  SELECT seq, regexp_replace(event_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS event_id, regexp_replace(session_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS session_id,
         regexp_replace(user_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS user_id, event_timestamp, regexp_replace(op, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS op,
         regexp_replace(product_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_id, quantity, regexp_replace(product_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_name
  FROM cart_events
), v AS (
  SELECT * FROM s
  WHERE coalesce(length(event_id), 0) > 0 AND event_timestamp IS NOT NULL
    AND (coalesce(length(user_id), 0) > 0 OR coalesce(length(session_id), 0) > 0)
    AND op IN ('set', 'remove', 'clear')
    AND (op NOT IN ('set', 'remove') OR coalesce(length(product_id), 0) > 0)
    AND (op <> 'set' OR (quantity IS NOT NULL AND quantity BETWEEN 1 AND 99))
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), a AS (
  SELECT *, CASE WHEN coalesce(length(user_id), 0) > 0 THEN 'user:' || user_id ELSE 'session:' || session_id END AS actor_key
  FROM v
), removed AS (
  SELECT actor_key, product_id, max(seq) AS removed FROM a WHERE op = 'remove' GROUP BY ALL
), cleared AS (
  SELECT actor_key, max(seq) AS cleared FROM a WHERE op = 'clear' GROUP BY ALL
), catalog AS (
  SELECT product_id, product_name FROM (
    SELECT src_line,
           CASE WHEN length(d) < 10 THEN lpad(d, 10, '0') ELSE d END AS product_id,
           nullif(regexp_replace(prod_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_name
    FROM (SELECT src_line, prod_name,
                 nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), '') AS d
          FROM articles) a
  ) p
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1
), live AS (
  SELECT a.*, c.product_name AS cat_name
  FROM a LEFT JOIN removed r USING (actor_key, product_id) LEFT JOIN cleared l USING (actor_key)
  LEFT JOIN catalog c USING (product_id)
  WHERE a.op = 'set' AND a.seq > coalesce(r.removed, -1) AND a.seq > coalesce(l.cleared, -1)
)
SELECT actor_key, product_id,
       arg_max(quantity, seq) AS quantity,
       arg_max(CASE WHEN coalesce(length(coalesce(product_name, cat_name)), 0) > 0
                    THEN coalesce(product_name, cat_name) ELSE 'Fashion piece' END, seq) AS product_name,
       arg_max(session_id, seq) FILTER (WHERE coalesce(length(session_id), 0) > 0) AS session_id,
       arg_max(user_id, seq) FILTER (WHERE coalesce(length(user_id), 0) > 0) AS user_id,
       max(seq) AS last_seq,
       arg_max(event_timestamp, seq) AS updated_at
FROM live
GROUP BY actor_key, product_id
