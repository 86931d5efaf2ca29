"""DuckDB reference SQL for the queries in `terms`."""

from newsloom.plans.common_sql import (
    BUCKET_COUNTS,
    PUBLICATION_MONTH,
    STORED_ITEMS,
    TERM_WEIGHTS,
    TOKEN_HASHES,
    TOKENS,
    TRAINING_ITEMS,
)
from newsloom.plans.store_sql import COMPACT_STORE_BY_LINK

_BUCKET_IDF = f"""{TRAINING_ITEMS}, {BUCKET_COUNTS},
frequencies AS (
    SELECT bucket::INT AS bucket, (SELECT count(*) FROM items) AS n_docs, count(id) AS df
    FROM range(20) AS every(bucket) LEFT JOIN filled USING (bucket) GROUP BY bucket),
bucket_idf AS (SELECT *, ln((n_docs + 1) / (df + 1)) AS idf FROM frequencies)"""

ARTICLE_TOKENS = f"""
WITH {STORED_ITEMS}, {TOKENS}, stop AS (SELECT coalesce(list(word), []) AS listed FROM stop_words)
SELECT id AS doc_id, tokens, list_filter(tokens, lambda t: NOT list_contains(listed, t)) AS kept
FROM token_lists, stop"""

HASHED_TERM_COUNTS = f"""
WITH {STORED_ITEMS}, {BUCKET_COUNTS}
SELECT id AS doc_id, list(n::INT ORDER BY bucket) AS counts, sum(n)::INT AS n_kept
FROM counts GROUP BY id"""

BUCKET_IDF = f"WITH {_BUCKET_IDF} SELECT * FROM bucket_idf"

HASHED_FEATURES = f"""
WITH {_BUCKET_IDF},
weighed AS (
    SELECT id, list(n * idf ORDER BY bucket) AS weighted, sqrt(sum((n * idf) ^ 2)) AS length
    FROM counts JOIN bucket_idf USING (bucket) GROUP BY id)
SELECT id AS doc_id, weighted,
    list_transform(weighted, lambda x: coalesce(x / nullif(length, 0), 0)) AS features
FROM weighed"""

BUCKET_COLLISIONS = f"""
WITH {STORED_ITEMS}, {TOKENS}, {TOKEN_HASHES},
sizes AS (SELECT unnest([20, 1024, 4096, 65536, 262144]) AS n_buckets),
loads AS (
    SELECT n_buckets, (h % n_buckets + n_buckets) % n_buckets AS bucket, count(*) AS n
    FROM hashes, sizes WHERE token <> '' GROUP BY ALL)
SELECT n_buckets, coalesce(sum(n), 0)::BIGINT AS n_terms, count(n) AS n_used,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_colliding, coalesce(max(n), 0) AS max_terms
FROM sizes LEFT JOIN loads USING (n_buckets) GROUP BY n_buckets"""

VOCABULARY_COUNTS = f"""
WITH {STORED_ITEMS}, {TOKENS}
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_no,
    count(*) AS n_occurrences, count(DISTINCT id) AS n_docs
FROM words GROUP BY word"""

CONTEXT_WORD_PAIRS = f"""
WITH {TRAINING_ITEMS}, {TOKENS},
sentences AS (SELECT id, list_filter(tokens, lambda t: t <> '') AS listed FROM token_lists),
placed AS (SELECT id, unnest(listed) AS word, generate_subscripts(listed, 1) AS i FROM sentences),
near AS (SELECT id, word, i + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS i FROM placed),
pairs AS (
    SELECT near.word, placed.word AS context_word, count(*) AS n_pairs
    FROM near JOIN placed USING (id, i) GROUP BY ALL)
SELECT *, ln(n_pairs * sum(n_pairs) OVER () / sum(n_pairs) OVER (PARTITION BY word)
    / sum(n_pairs) OVER (PARTITION BY context_word)) AS pmi
FROM pairs QUALIFY n_pairs >= 5"""

TERM_IDF = f"WITH {STORED_ITEMS}, {TOKENS}, {TERM_WEIGHTS} SELECT * FROM idf"

TFIDF_WEIGHTS = f"""
WITH {STORED_ITEMS}, {TOKENS}, {TERM_WEIGHTS}
SELECT id AS doc_id, term, tf::INT AS tf, tfidf, weight FROM weights"""

ARTICLE_KEYWORDS = f"""
WITH {STORED_ITEMS}, {TOKENS}, {TERM_WEIGHTS}
SELECT id AS doc_id,
    row_number() OVER (PARTITION BY id ORDER BY round(tfidf, 9) DESC, term)::INT AS place,
    term, tfidf
FROM weights QUALIFY place <= 5"""

CATEGORY_KEYWORDS = f"""
WITH {STORED_ITEMS}, {TOKENS}, {TERM_WEIGHTS},
members AS (
    SELECT id, category, count(*) OVER (PARTITION BY category) AS size
    FROM items WHERE category <> ''),
means AS (
    SELECT category, term, sum(weight) / size AS score, count(*) AS n_docs
    FROM members JOIN weights USING (id) GROUP BY category, term, size)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term)::INT AS place,
    term, score, n_docs
FROM means QUALIFY place <= 10"""

MONTH_KEYWORDS = f"""
WITH items AS (
    SELECT doc_id AS id, article, {PUBLICATION_MONTH} AS month FROM ({COMPACT_STORE_BY_LINK})
    WHERE month IS NOT NULL),
{TOKENS},
sizes AS (SELECT month, count(*) AS size FROM items GROUP BY month),
counts AS (
    SELECT month, term, count(DISTINCT id) AS n_docs FROM terms JOIN items USING (id) GROUP BY ALL),
rates AS (
    SELECT *, sum(n_docs) OVER (PARTITION BY term) * size / (SELECT count(*) FROM items) AS expected
    FROM counts JOIN sizes USING (month)),
rises AS (SELECT *, n_docs * ln(n_docs / expected) AS score FROM rates WHERE n_docs > expected)
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, term)::INT AS place,
    term, n_docs, expected, score
FROM rises QUALIFY place <= 10"""

SEARCH_ARTICLES = rf"""
WITH {STORED_ITEMS}, {TOKENS}, {TERM_WEIGHTS},
asked AS (
    SELECT search_id, unnest(regexp_extract_all(lower(phrase), '[^ .,!?\t\n\v\f\r]+')) AS term
    FROM saved_searches),
raw AS (SELECT search_id, term, sum(idf) AS x FROM asked JOIN idf USING (term) GROUP BY ALL),
wanted AS (
    SELECT search_id, term, x / nullif(sqrt(sum(x * x) OVER (PARTITION BY search_id)), 0) AS x
    FROM raw),
hits AS (
    SELECT search_id, id, sum(x * weight) AS score FROM wanted JOIN weights USING (term)
    GROUP BY ALL HAVING score > 0)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, id)::INT AS place,
    doc_id, title, score
FROM hits JOIN items USING (id) QUALIFY place <= 10"""

APPROX_FREQUENT_TERMS = f"""
WITH {STORED_ITEMS}, {TOKENS}
SELECT term, count(*) AS n_occurrences, sum(count(*)) OVER ()::BIGINT AS n_total
FROM terms GROUP BY term QUALIFY n_occurrences * 1000 >= n_total"""

# Exact reference values for the two approximate queries.
EXACT_VOCABULARY_SIZES = f"""
WITH {STORED_ITEMS}, {TOKENS}
SELECT CASE WHEN grouping(category) = 1 THEN 'all' ELSE 'category' END AS scope, category,
    count(DISTINCT id) AS n_docs, count(DISTINCT term) AS n_terms,
    count(DISTINCT nullif(link, '')) AS n_links
FROM items LEFT JOIN terms USING (id) GROUP BY ROLLUP (category)"""

SORTED_ARTICLE_LENGTHS = f"""
WITH {STORED_ITEMS}, {TOKENS},
lengths AS (
    SELECT id, category, count(word) AS n FROM items LEFT JOIN words USING (id) GROUP BY ALL)
SELECT category, list(n ORDER BY n) AS lengths FROM lengths GROUP BY category"""
