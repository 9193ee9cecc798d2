-- Feed requests against the request contract: one row per request id, sorted violation names.
WITH r AS (
  SELECT * FROM feed_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), v AS (
  SELECT request_id, list_filter([
    CASE WHEN blended_k IS NOT NULL AND NOT (blended_k BETWEEN 1 AND 200) THEN 'blended_k' END,
    CASE WHEN collaborative_k IS NOT NULL AND NOT (collaborative_k BETWEEN 1 AND 100) THEN 'collaborative_k' END,
    CASE WHEN content_k IS NOT NULL AND NOT (content_k BETWEEN 1 AND 100) THEN 'content_k' END,
    CASE WHEN max_recent_events IS NOT NULL AND NOT (max_recent_events BETWEEN 1 AND 50) THEN 'max_recent_events' END,
    CASE WHEN reranked_k IS NOT NULL AND NOT (reranked_k BETWEEN 1 AND 200) THEN 'reranked_k' END,
    CASE WHEN reranking_overrides.apply_top_n IS NOT NULL AND NOT (reranking_overrides.apply_top_n BETWEEN 1 AND 100) THEN 'reranking_overrides.apply_top_n' END,
    CASE WHEN coalesce(reranking_overrides.blended_score < 0, false) THEN 'reranking_overrides.blended_score' END,
    CASE WHEN coalesce(reranking_overrides.group_penalty < 0, false) THEN 'reranking_overrides.group_penalty' END,
    CASE WHEN coalesce(reranking_overrides.max_penalty < 0, false) THEN 'reranking_overrides.max_penalty' END,
    CASE WHEN coalesce(reranking_overrides.search_signal < 0, false) THEN 'reranking_overrides.search_signal' END,
    CASE WHEN coalesce(reranking_overrides.session_signal < 0, false) THEN 'reranking_overrides.session_signal' END,
    CASE WHEN coalesce(reranking_overrides.type_penalty < 0, false) THEN 'reranking_overrides.type_penalty' END,
    CASE WHEN search_k IS NOT NULL AND NOT (search_k BETWEEN 1 AND 100) THEN 'search_k' END,
    CASE WHEN session_k IS NOT NULL AND NOT (session_k BETWEEN 1 AND 100) THEN 'session_k' END,
    CASE WHEN coalesce(source_weights.collaborative < 0, false) THEN 'source_weights.collaborative' END,
    CASE WHEN coalesce(source_weights.content < 0, false) THEN 'source_weights.content' END,
    CASE WHEN coalesce(source_weights.search < 0, false) THEN 'source_weights.search' END,
    CASE WHEN coalesce(source_weights.session < 0, false) THEN 'source_weights.session' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM r
)
SELECT request_id, len(violations) = 0 AS valid, violations FROM v
