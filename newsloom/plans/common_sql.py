"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each CTE constant holds one or more entries of a `WITH` clause. The text-processing CTEs read an
`items` relation with `id` and `article` columns, provided by `STORED_ITEMS` or `SENT_ITEMS`.
"""

STORED_ITEMS = "items AS (SELECT doc_id AS id, * FROM news_docs)"

TRAINING_ITEMS = (
    "items AS (SELECT doc_id AS id, * FROM news_docs WHERE category = 'asia')"
)

MESSAGES = """
objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body
    FROM news_messages WHERE topic = 'news'),
decoded AS (
    SELECT msg_partition, msg_offset, sent_at, msg_value,
        body ->> '$.link' AS link, body ->> '$.category' AS category, body ->> '$.title' AS title,
        body ->> '$.author' AS author, body ->> '$.date' AS date_text,
        CASE WHEN json_type(body, '$.article') = 'ARRAY'
            THEN from_json(body -> '$.article', '["VARCHAR"]') END AS article,
        body ->> '$.spider' AS spider,
        CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(body, '$.article') NOT IN ('ARRAY', 'NULL') THEN 'bad_article'
        END AS fault
    FROM objects),
checked AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
        WHEN coalesce(link, '') = '' THEN 'missing_link'
        WHEN coalesce(category, '') = '' THEN 'missing_category'
        WHEN coalesce(title, '') = '' THEN 'missing_title'
        WHEN coalesce(author, '') = '' THEN 'missing_author'
        WHEN coalesce(date_text, '') = '' THEN 'missing_date'
        WHEN coalesce(len(article), 0) = 0 THEN 'missing_article' END AS reason
    FROM decoded),
accepted AS (SELECT * FROM checked WHERE fault IS NULL)"""

LATEST_MESSAGE_FIRST = "sent_at DESC, msg_partition DESC, msg_offset DESC"

SENT_ITEMS = f"""{MESSAGES},
items AS (SELECT msg_partition || ':' || msg_offset AS id, * FROM accepted)"""

TOKENS = r"""
spaced AS (
    SELECT id, regexp_replace(lower(coalesce(array_to_string(article, ''), '')),
        '[.,!?\t\n\v\f\r]', ' ', 'g') AS text
    FROM items),
token_lists AS (
    SELECT id, CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []
        ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
    FROM spaced),
tokens AS (SELECT id, unnest(tokens) AS token FROM token_lists),
words AS (SELECT id, token AS word FROM tokens WHERE token <> ''),
kept AS (SELECT * FROM tokens WHERE token NOT IN (SELECT word FROM stop_words)),
terms AS (SELECT id, token AS term FROM kept WHERE token <> '')"""

# Signed MurmurHash3 (x86, 32-bit, seed 42) of each distinct token after stop word removal.
TOKEN_HASHES = """
blocks AS (
    SELECT token, strlen(token) AS size, list_transform(
        regexp_extract_all(hex(encode(token)), '.{1,8}'),
        lambda b: ('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::HUGEINT * 3432918353 % 4294967296
    ) AS blocks
    FROM (SELECT DISTINCT token FROM kept)),
scrambled AS (
    SELECT token, size, list_transform(
        blocks, lambda k: (k * 32768 + k // 131072) * 461845907 % 4294967296) AS blocks
    FROM blocks),
folded AS (
    SELECT token, xor(xor(size::HUGEINT, coalesce(blocks[size // 4 + 1], 0)), list_reduce(
        list_prepend(42::HUGEINT, blocks[:size // 4]),
        lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296)) AS h
    FROM scrambled),
mixed AS (
    SELECT token, xor(h, h // 65536) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2, xor(h2, h2 // 65536) AS h3
    FROM folded),
hashes AS (SELECT token, ((h3 + 2147483648) % 4294967296 - 2147483648)::BIGINT AS h FROM mixed)"""

BUCKET_COUNTS = f"""{TOKENS}, {TOKEN_HASHES},
filled AS (
    SELECT id, (h % 20 + 20) % 20 AS bucket, count(*) AS n FROM kept JOIN hashes USING (token)
    GROUP BY ALL),
counts AS (
    SELECT id, bucket, coalesce(n, 0) AS n
    FROM (SELECT id, unnest(range(20)) AS bucket FROM items) LEFT JOIN filled USING (id, bucket))"""

TERM_WEIGHTS = """
tf AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY ALL),
idf AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM items) AS n_docs,
        ln(((SELECT count(*) FROM items) + 1) / (count(*) + 1)) AS idf
    FROM tf GROUP BY term),
weights AS (
    SELECT id, term, tf, tf * idf AS tfidf,
        coalesce(tfidf / nullif(sqrt(sum(tfidf * tfidf) OVER (PARTITION BY id)), 0), 0) AS weight
    FROM tf JOIN idf USING (term))"""

# `scores` has one row per item and model; `scored` keeps only the latest model (`age` = 1).
SCORES = f"""{BUCKET_COUNTS},
models AS (
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age FROM cluster_models),
weighed AS (
    SELECT id, model_id, list(n * idf[bucket + 1] ORDER BY bucket) AS weighted,
        sqrt(sum((n * idf[bucket + 1]) ^ 2 ORDER BY bucket)) AS length
    FROM counts, models GROUP BY ALL),
measured AS (
    SELECT id, model_id, age,
        list_transform(weighted, lambda x: coalesce(x / nullif(length, 0), 0)) AS features,
        list_transform(centres, lambda centre: list_distance(features, centre) ^ 2) AS distances
    FROM weighed JOIN models USING (model_id)),
scores AS (
    SELECT id, model_id, age, features, list_min(distances) AS distance,
        (list_position(distances, distance) - 1)::INT AS cluster_no
    FROM measured),
scored AS (SELECT * FROM items JOIN scores USING (id) WHERE age = 1),
clusters AS (SELECT unnest(range(len(centres)))::INT AS cluster_no FROM models WHERE age = 1)"""

EMBEDDINGS = f"""{TOKENS},
sums AS (
    SELECT id, i, count(word) AS n_words, count(embedding) AS n_known,
        coalesce(sum(embedding[i]::DOUBLE), 0) AS total
    FROM items LEFT JOIN words USING (id) LEFT JOIN word_vectors USING (word), range(1, 17) AS r(i)
    GROUP BY ALL),
embedded AS (
    SELECT id, n_words::INT AS n_words, n_known::INT AS n_known,
        list(total / greatest(n_words, 1) ORDER BY i) AS embedding
    FROM sums GROUP BY ALL),
directed AS (SELECT id, embedding FROM embedded WHERE list_dot_product(embedding, embedding) > 0)"""

PUBLICATION_MONTH = """
CASE WHEN regexp_full_match(date_text, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
    THEN strftime(try_strptime(date_text, '%B %d, %Y'), '%Y-%m') END"""
