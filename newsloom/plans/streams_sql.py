"""DuckDB reference SQL for the final results of the queries in `streams`."""

from newsloom.plans.common_sql import (
    EMBEDDINGS,
    LATEST_MESSAGE_FIRST,
    MESSAGES,
    SCORES,
    SENT_ITEMS,
    TERM_WEIGHTS,
    TOKENS,
)

STREAM_MESSAGE_PAIRS = """
SELECT msg_partition, msg_offset, msg_key, msg_value FROM news_messages WHERE topic = 'news'"""

# Expected output of `stream_messages_to_store`, excluding the generated IDs.
COMPLETE_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, link, category, title, author, date_text, article
FROM checked WHERE reason IS NULL"""

STREAM_UPSERT_LATEST = f"""
WITH {MESSAGES}
SELECT link, category, title, author, date_text, article, sent_at AT TIME ZONE 'UTC' AS sent_at,
    min(accepted.sent_at) OVER (PARTITION BY link) AT TIME ZONE 'UTC' AS first_sent_at,
    count(*) OVER (PARTITION BY link) AS n_messages
FROM accepted WHERE link <> ''
QUALIFY row_number() OVER (PARTITION BY link ORDER BY {LATEST_MESSAGE_FIRST}) = 1"""

STREAM_SCORE_ARTICLES = f"""
WITH {SENT_ITEMS}, {SCORES}
SELECT msg_partition, msg_offset, sha256(link) AS doc_id, link, cluster_no AS prediction, distance
FROM scored"""

STREAM_SCORE_MODEL_IN_FORCE = f"""
WITH {SENT_ITEMS}, {SCORES},
due AS (
    SELECT id, msg_partition, msg_offset,
        (SELECT min(age) FROM models WHERE saved_at <= sent_at) AS age
    FROM items)
SELECT msg_partition, msg_offset, model_id, cluster_no AS prediction, distance
FROM due LEFT JOIN scores USING (id, age)"""

STREAM_CLUSTER_COUNTS = f"""
WITH {SENT_ITEMS}, {SCORES}
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour_start, cluster_no,
    count(*) AS n_messages, avg(distance) AS mean_distance
FROM scored GROUP BY ALL"""

STREAM_TERM_IDF = f"WITH {SENT_ITEMS}, {TOKENS}, {TERM_WEIGHTS} SELECT * FROM idf"

STREAM_SEARCH_ALERTS = f"""
WITH {MESSAGES},
sent AS (SELECT msg_partition || ':' || msg_offset AS id, * FROM accepted),
items AS (
    SELECT id, article FROM sent
    UNION ALL SELECT 'search ' || search_id, [phrase] FROM saved_searches),
{EMBEDDINGS}
SELECT msg_partition, msg_offset, search_id, link, title,
    list_cosine_similarity(s.embedding, m.embedding) AS similarity
FROM sent JOIN directed m USING (id),
    saved_searches JOIN directed s ON s.id = 'search ' || search_id
WHERE round(similarity, 9) >= 0.8"""
