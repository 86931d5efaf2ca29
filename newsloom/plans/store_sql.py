"""DuckDB reference SQL for the queries in `store`."""

from newsloom.plans.common_sql import LATEST_MESSAGE_FIRST, MESSAGES, PUBLICATION_MONTH

_CONTENT = "row(category, title, author, date_text, article)"

INGEST_CATEGORY_CORPUS = r"""
SELECT doc_id, regexp_replace(
    lower(coalesce(array_to_string(article, ''), '')), '[.,!?\n]', ' ', 'g') AS article
FROM news_docs WHERE category = 'asia'"""

CORPUS_TEXT_DUMP = f"""
SELECT '(' || doc_id || ',' || replace(article, chr(13), ' ') || ')' AS line
FROM ({INGEST_CATEGORY_CORPUS})"""

VALIDATE_STORED_ITEMS = """
WITH checked AS (
    SELECT doc_id, link, list_filter([
        CASE WHEN coalesce(link, '') = '' THEN 'link' END,
        CASE WHEN coalesce(category, '') = '' THEN 'category' END,
        CASE WHEN coalesce(title, '') = '' THEN 'title' END,
        CASE WHEN coalesce(author, '') = '' THEN 'author' END,
        CASE WHEN coalesce(date_text, '') = '' THEN 'date_text' END,
        CASE WHEN coalesce(len(article), 0) = 0 THEN 'article' END
    ], lambda field: field IS NOT NULL) AS missing
    FROM news_docs)
SELECT doc_id, link, len(missing) = 0 AS complete, missing FROM checked"""

DECODE_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, link, category, title, author, date_text, article, spider
FROM accepted"""

QUARANTINE_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, reason, msg_value FROM checked WHERE reason IS NOT NULL"""

COMPACT_STORE_BY_LINK = """
SELECT *, count(*) OVER copies AS n_copies, min(doc_id) OVER copies AS first_doc_id
FROM news_docs
WINDOW copies AS (PARTITION BY link, CASE WHEN coalesce(link, '') = '' THEN doc_id END)
QUALIFY doc_id = max(doc_id) OVER copies"""

UPSERT_ARTICLES_BY_LINK = f"""
WITH {MESSAGES},
target AS (
    SELECT *, {_CONTENT} AS content FROM news_docs WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY doc_id DESC) = 1),
changes AS (
    SELECT *, {_CONTENT} AS content FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY {LATEST_MESSAGE_FIRST}) = 1)
SELECT link, coalesce(t.doc_id, sha256(link)) AS doc_id,
    c.category, c.title, c.author, c.date_text, c.article,
    CASE WHEN t.doc_id IS NULL THEN 'inserted'
        WHEN t.content IS DISTINCT FROM c.content THEN 'updated' ELSE 'unchanged' END AS action
FROM changes c LEFT JOIN target t USING (link)
UNION ALL
SELECT link, doc_id, category, title, author, date_text, article, 'unchanged'
FROM target ANTI JOIN changes USING (link)"""

RECONCILE_STORE_AND_TOPIC = f"""
WITH {MESSAGES},
in_store AS (
    SELECT link, count(*) AS n, first({_CONTENT} ORDER BY doc_id DESC) AS content
    FROM news_docs WHERE link <> '' GROUP BY link),
on_topic AS (
    SELECT link, count(*) AS n, first({_CONTENT} ORDER BY {LATEST_MESSAGE_FIRST}) AS content
    FROM accepted WHERE link <> '' GROUP BY link)
SELECT link, coalesce(s.n, 0) AS n_stored, coalesce(t.n, 0) AS n_sent,
    CASE WHEN t.n IS NULL THEN 'store_only' WHEN s.n IS NULL THEN 'topic_only'
        WHEN s.content IS DISTINCT FROM t.content THEN 'different' ELSE 'same' END AS state
FROM in_store s FULL JOIN on_topic t USING (link)"""

ARTICLE_REVISIONS = f"""
SELECT link, count(*) AS n_copies, count(DISTINCT {_CONTENT}) AS n_versions, list_filter([
        CASE WHEN count(DISTINCT row(category)) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT row(title)) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT row(author)) > 1 THEN 'author' END,
        CASE WHEN count(DISTINCT row(date_text)) > 1 THEN 'date_text' END,
        CASE WHEN count(DISTINCT row(article)) > 1 THEN 'article' END
    ], lambda field: field IS NOT NULL) AS changed
FROM news_docs WHERE link <> '' GROUP BY link HAVING n_versions > 1"""

COPY_STORE_BY_CATEGORY = """
SELECT nullif(category, '') AS category, count(*) AS n_docs,
    sum(coalesce(len(article), 0))::BIGINT AS n_entries,
    min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM news_docs GROUP BY 1"""

CATEGORY_MONTH_COUNTS = f"""
SELECT category, {PUBLICATION_MONTH} AS month, count(*) AS n_docs,
    count(DISTINCT nullif(link, '')) AS n_links, count(DISTINCT nullif(author, '')) AS n_bylines,
    count(*) FILTER (coalesce(len(article), 0) = 0) AS n_without_text
FROM news_docs GROUP BY 1, 2"""

WRITER_PROFILES = f"""
WITH pieces AS (
    SELECT doc_id, category, regexp_replace(trim(upper(author), ' '), '^BY ', '') AS names,
        unnest(regexp_split_to_array(names, ',| AND ')) AS piece
    FROM ({COMPACT_STORE_BY_LINK})),
signed AS (
    SELECT DISTINCT doc_id, nullif(category, '') AS category, trim(piece, ' ') AS writer
    FROM pieces WHERE writer <> ''),
main AS (
    SELECT writer, category AS main_category, count(*) AS n FROM signed WHERE category IS NOT NULL
    GROUP BY writer, category
    QUALIFY row_number() OVER (PARTITION BY writer ORDER BY n DESC, category) = 1)
SELECT own.writer, count(DISTINCT own.doc_id) AS n_articles,
    count(DISTINCT other.doc_id) AS n_shared, count(DISTINCT other.writer) AS n_cowriters,
    count(DISTINCT own.category) AS n_categories, main_category, coalesce(n, 0) AS n_main
FROM signed own
LEFT JOIN signed other ON own.doc_id = other.doc_id AND own.writer <> other.writer
LEFT JOIN main ON main.writer = own.writer
GROUP BY own.writer, main_category, n"""
