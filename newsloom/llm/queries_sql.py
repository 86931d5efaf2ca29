"""DuckDB SQL that states the results of queries by brute force, to test them on small tables."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_TERMS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# All columns of `benchmark_overlap` but the last.
EXACT_BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
),
places AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
    FROM places JOIN windows USING (phrase, width)
),
per_document AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(names, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN per_document USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS core FROM numbered),
hosts AS (SELECT source, count(*) AS n_pages FROM documents GROUP BY source),
judged AS (
    SELECT doc_id, line, line_no,
           core <> '' AND count(DISTINCT doc_id) OVER same >= 3
               AND count(DISTINCT doc_id) OVER same / n_pages > 0.02 AS dropped
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    WINDOW same AS (PARTITION BY lines.source, core)
),
rebuilt AS (
    SELECT doc_id, count(*) FILTER (dropped) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

# The columns of `text_likelihoods` that do not depend on the tree's contexts.
UNIGRAM_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append({_WORDS}, '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
