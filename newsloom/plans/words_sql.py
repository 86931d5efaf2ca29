"""DuckDB reference SQL for the queries in `words` that use saved vectors."""

from newsloom.plans.common_sql import EMBEDDINGS, STORED_ITEMS, TOKENS

NEAREST_WORDS = """
WITH vectors AS (
    SELECT word, embedding::DOUBLE[] AS v FROM word_vectors WHERE list_dot_product(v, v) > 0),
answers AS (
    SELECT asked.word AS query_word, other.word,
        list_cosine_similarity(asked.v, other.v) AS similarity,
        row_number() OVER (
            PARTITION BY asked.word ORDER BY round(similarity, 9) DESC, other.word) AS place
    FROM vectors asked JOIN vectors other ON asked.word <> other.word
    WHERE asked.word IN (SELECT word FROM word_queries) QUALIFY place <= 5)
SELECT query_id, place::INT AS place, query_word, word, similarity
FROM (SELECT DISTINCT query_id, word AS query_word FROM word_queries)
JOIN answers USING (query_word)"""

ARTICLE_VECTORS = f"""
WITH {STORED_ITEMS}, {EMBEDDINGS}
SELECT id AS doc_id, n_words, n_known, embedding FROM embedded"""

WORD_MODEL_COVERAGE = f"""
WITH {STORED_ITEMS}, {EMBEDDINGS}
SELECT category, count(*) AS n_docs, count(*) FILTER (e.n_words > 0 AND e.n_known = 0) AS n_blind,
    sum(e.n_words)::BIGINT AS n_words, sum(e.n_known)::BIGINT AS n_known,
    sum(e.n_known) / nullif(sum(e.n_words), 0) AS known_share
FROM items JOIN embedded e USING (id) GROUP BY category"""

UNKNOWN_WORDS = f"""
WITH {STORED_ITEMS}, {TOKENS}
SELECT word, count(*) AS n_occurrences, count(DISTINCT id) AS n_docs
FROM words ANTI JOIN word_vectors USING (word) GROUP BY word HAVING n_occurrences >= 5"""

SEMANTIC_SEARCH = f"""
WITH items AS (
    SELECT 'doc ' || doc_id AS id, article FROM news_docs
    UNION ALL SELECT 'search ' || search_id, [phrase] FROM saved_searches),
{EMBEDDINGS},
pairs AS (
    SELECT search_id, doc_id, title, list_cosine_similarity(s.embedding, d.embedding) AS similarity
    FROM saved_searches JOIN directed s ON s.id = 'search ' || search_id,
        news_docs JOIN directed d ON d.id = 'doc ' || doc_id)
SELECT search_id,
    row_number() OVER (
        PARTITION BY search_id ORDER BY round(similarity, 9) DESC, doc_id)::INT AS place,
    doc_id, title, similarity
FROM pairs QUALIFY place <= 5"""
