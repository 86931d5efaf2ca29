"""Synthetic test data and assertion helpers."""

import random
import zlib
from collections import Counter

import duckdb

from newsloom.session import create_dataframe
from tests.support.frames import collect_rows


def make_random_text(n_words, seed, vocabulary=5_000):
    """Return `n_words` synthetic words, sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


LONG_TEXT = "\n".join(make_random_text(50, seed) for seed in range(1_200))
DUPLICATE_TEXT = (
    "The same row stands in this table twice, with every one of its columns."
)
# doc_id, text, lang, source, n_chars
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\r\n\n", "en", None, 5),
    (4, "x", "en", "a", 1),
    (5, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (6, DUPLICATE_TEXT, "en", "b", 71),
    (6, DUPLICATE_TEXT, "en", "b", 71),
    (7, "İI Été\xa0七 😀 \x00 ß\u2028end", "fr", None, 18),
    (8, "One id, two texts: the first.", None, None, None),
    (8, "Another text under the id of the last one.", None, None, None),
    (None, "A row that has no id at all.", "en", "b", 28),
    (-(2**62), "12 345 +++", "fr", "b", 10),
    (None, None, None, None, None),
]
EDGE_CASE_ROWS_WITH_LETTERS = [
    row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
]
COLLIDING_COLUMNS = (
    *"key row doc term position node root bucket host line count token range_no".split(),
    "with.dot and space",
)


def make_corpus(spark, texts):
    """Create a multi-partition `(doc_id, text)` DataFrame with sequential ids from 0."""
    return create_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def values_by_id(df, column):
    return [
        row[column] for row in sorted(collect_rows(df), key=lambda row: row["doc_id"])
    ]


def computed(spark, texts, expr):
    """Evaluate a column expression on each text and return the values in input order."""
    return values_by_id(
        make_corpus(spark, texts).select("doc_id", expr.alias("value")), "value"
    )


def assert_rows_preserved(df, expected=EDGE_CASE_ROWS):
    """Assert that `df` has exactly the expected rows, with their colliding columns unchanged."""
    rows = collect_rows(df)
    n_columns = len(EDGE_CASE_ROWS[0]) + len(COLLIDING_COLUMNS)
    actual = Counter(tuple(row.values())[:n_columns] for row in rows)
    assert actual == Counter((*row, *COLLIDING_COLUMNS) for row in expected)


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return conn.sql(query).to_arrow_table().to_pylist()
