"""DuckDB reference SQL for the queries in `scoring`."""

from newsloom.plans.common_sql import (
    PUBLICATION_MONTH,
    SCORES,
    STORED_ITEMS,
    TERM_WEIGHTS,
)

SCORE_STORED_ARTICLES = f"""
WITH {STORED_ITEMS}, {SCORES}
SELECT doc_id, model_id, features, cluster_no AS prediction, distance FROM scored"""

SCORE_PLAIN_DOCUMENTS = f"""
WITH items AS (SELECT doc_id AS id, doc_id, lang, [text] AS article FROM documents), {SCORES}
SELECT doc_id, lang, n_kept, cluster_no AS prediction, distance
FROM scored JOIN (SELECT id, sum(n)::INT AS n_kept FROM counts GROUP BY id) USING (id)"""

CLUSTER_QUALITY = f"""
WITH {STORED_ITEMS}, {SCORES},
cells AS (
    SELECT id, cluster_no, unnest(features) AS x, generate_subscripts(features, 1) AS i
    FROM scored),
moments AS (
    SELECT cluster_no AS other, i, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance
    FROM cells GROUP BY ALL),
gaps AS (
    SELECT id, cluster_no = other AS is_own, other, n, sum((x - mean) ^ 2 + variance) AS gap
    FROM cells JOIN moments USING (i) GROUP BY ALL),
sides AS (
    SELECT id, min(gap * n / nullif(n - 1, 0)) FILTER (is_own) AS a,
        min(gap) FILTER (NOT is_own) AS b
    FROM gaps GROUP BY id),
rated AS (
    SELECT cluster_no, distance, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM scored JOIN sides USING (id))
SELECT cluster_no, count(distance) AS n_docs, coalesce(sum(distance), 0) AS cost,
    avg(silhouette) AS silhouette
FROM clusters LEFT JOIN rated USING (cluster_no) GROUP BY cluster_no"""

CLUSTER_TOP_TERMS = f"""
WITH {STORED_ITEMS}, {SCORES}, {TERM_WEIGHTS},
members AS (SELECT id, cluster_no, count(*) OVER (PARTITION BY cluster_no) AS size FROM scored),
means AS (
    SELECT cluster_no, term, sum(weight) / size AS score, count(*) AS n_docs
    FROM members JOIN weights USING (id) GROUP BY cluster_no, term, size)
SELECT cluster_no,
    row_number() OVER (PARTITION BY cluster_no ORDER BY round(score, 9) DESC, term)::INT AS place,
    term, score, n_docs
FROM means QUALIFY place <= 10"""

CLUSTER_EXEMPLARS = f"""
WITH {STORED_ITEMS}, {SCORES},
firsts AS (
    SELECT * FROM scored
    QUALIFY coalesce(link, '') = ''
        OR row_number() OVER (PARTITION BY cluster_no, link ORDER BY round(distance, 9), id) = 1)
SELECT cluster_no,
    row_number() OVER (PARTITION BY cluster_no ORDER BY round(distance, 9), id)::INT AS place,
    doc_id, link, title, distance
FROM firsts QUALIFY place <= 3"""

CLUSTER_CATEGORY_MIX = f"""
WITH {STORED_ITEMS}, {SCORES}
SELECT cluster_no, category, count(*) AS n_docs,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS cluster_share,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM scored GROUP BY cluster_no, category"""

CLUSTER_MONTHLY_TREND = f"""
WITH {STORED_ITEMS}, {SCORES},
dated AS (SELECT {PUBLICATION_MONTH} AS month, cluster_no AS own FROM scored),
shares AS (
    SELECT month, cluster_no, count(*) FILTER (own = cluster_no) AS n_docs,
        n_docs / count(*) AS share, (month || '-01')::DATE AS first_day
    FROM dated, clusters GROUP BY month, cluster_no)
SELECT now.month, now.cluster_no, now.n_docs, now.share, now.share - earlier.share AS share_change
FROM shares now LEFT JOIN shares earlier ON earlier.cluster_no = now.cluster_no
    AND earlier.first_day + INTERVAL 1 MONTH = now.first_day"""

MODEL_ASSIGNMENT_SHIFT = f"""
WITH {STORED_ITEMS}, {SCORES},
moves AS (
    SELECT earlier.cluster_no AS old_cluster, scored.cluster_no AS new_cluster, count(*) AS n_docs
    FROM scored JOIN scores earlier USING (id)
    WHERE earlier.age = (SELECT least(count(*), 2) FROM models) GROUP BY ALL)
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY old_cluster) AS share,
    row_number() OVER (PARTITION BY old_cluster ORDER BY n_docs DESC, new_cluster) = 1 AS successor
FROM moves"""
