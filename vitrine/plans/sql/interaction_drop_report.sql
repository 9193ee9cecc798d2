-- One row accounting for every raw purchase row by its first failing drop reason.
WITH users AS (
WITH typed AS (
  SELECT src_line,
         nullif(regexp_replace(customer_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS user_id,
         coalesce(upper(nullif(regexp_replace(club_member_status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')), 'UNKNOWN') AS club_member_status,
         coalesce(upper(nullif(regexp_replace(fashion_news_frequency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')), 'UNKNOWN') AS fashion_news_frequency,
         try_cast(regexp_replace(age, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) AS age_num,
         nullif(regexp_replace(postal_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS postal_code
  FROM customers
)
SELECT user_id, club_member_status, fashion_news_frequency,
       CASE WHEN age_num BETWEEN 13 AND 100 THEN age_num END AS age,
       postal_code
FROM typed
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_line) = 1
), products AS (
  SELECT product_id FROM (
    SELECT src_line, (CASE WHEN length(nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), '')) < 10 THEN lpad(nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), ''), 10, '0') ELSE nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), '') END) AS product_id, nullif(regexp_replace(prod_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_name
    FROM articles
  ) p
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  GROUP BY product_id
), typed AS (
  SELECT nullif(regexp_replace(customer_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS user_id,
         (CASE WHEN length(nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), '')) < 10 THEN lpad(nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), ''), 10, '0') ELSE nullif(regexp_replace(replace(regexp_replace(article_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.0', ''), '[^0-9]', '', 'g'), '') END) AS product_id,
         CASE WHEN regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(t_dat, '%Y-%m-%d') AS TIMESTAMP) END AS t_dat,
         CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(CAST(regexp_replace(price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) AS FLOAT) END AS price
  FROM transactions
), classified AS (
  SELECT t.*,
         CASE WHEN t.user_id IS NULL OR t.product_id IS NULL OR t.t_dat IS NULL THEN 'missing_core_fields'
              WHEN t.price IS NULL OR t.price <= 0 THEN 'invalid_price'
              WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN p.product_id IS NULL THEN 'unknown_product' END AS reason
  FROM typed t LEFT JOIN users u ON t.user_id = u.user_id LEFT JOIN products p ON t.product_id = p.product_id
), c AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE reason = 'missing_core_fields') AS dropped_missing_core_fields,
         count(*) FILTER (WHERE reason = 'invalid_price') AS dropped_invalid_price,
         count(*) FILTER (WHERE reason = 'unknown_user') AS dropped_unknown_user,
         count(*) FILTER (WHERE reason = 'unknown_product') AS dropped_unknown_product,
         min(t_dat) FILTER (WHERE reason IS NULL) AS date_min,
         max(t_dat) FILTER (WHERE reason IS NULL) AS date_max
  FROM classified
)
SELECT raw_rows, dropped_missing_core_fields, dropped_invalid_price, dropped_unknown_user, dropped_unknown_product,
       dropped_missing_core_fields + dropped_invalid_price + dropped_unknown_user + dropped_unknown_product
         AS total_rows_dropped,
       raw_rows - (dropped_missing_core_fields + dropped_invalid_price + dropped_unknown_user
                   + dropped_unknown_product) AS output_rows,
       date_min, date_max,
       CASE WHEN raw_rows = 0 THEN 0.0 ELSE round((dropped_missing_core_fields + dropped_invalid_price
            + dropped_unknown_user + dropped_unknown_product) / raw_rows, 4) END AS drop_rate
FROM c
