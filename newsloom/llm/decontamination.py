"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind
from newsloom.llm.documents import wrap_with_key
from newsloom.llm.phrase_index import (
    PhraseIndex,
    decode_doc_id,
    encode_doc_id,
    term_of,
    split_words,
)
from newsloom.operators.joins import Lookup, lookup_join
from newsloom.session import materialise

WINDOW_WORDS = 10


def benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `(doc, item_id, start, end, gaps)` for every match of a benchmark n-gram.

    An n-gram is `window` consecutive words of an item's `text`, or all the words of a shorter item.
    Items without words produce no n-grams. A match may contain up to `slop` extra words.
    """

    def build_ngrams(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        return F.when(
            F.size(terms) > 0, F.transform(starts, lambda i: F.slice(terms, i, window))
        )

    ngram = F.explode(bind(F.transform(split_words("text"), term_of), build_ngrams))
    ngrams = benchmark.select("item_id", ngram.alias("terms")).distinct()
    ngrams = materialise(ngrams.withColumn("phrase", F.xxhash64("terms")))
    matches = index.search(ngrams.select("phrase", "terms").distinct(), slop)
    item_matches = lookup_join(matches, ngrams.select("phrase", "item_id"), "phrase")
    return item_matches.select("doc", "item_id", "start", "end", "gaps")


def contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Report benchmark overlap, with one row per indexed `doc_id`.

    `n_hit` is how many of the document's `n_words` are covered by exact matches, and `items` is the
    sorted list of exactly matched items. `near_items` also includes items matched with up to `slop`
    inserted words. Null and empty texts have no words. Rows with the same id, including null, form
    one document whose texts share word positions. Duplicate items count once; an item with a null
    id contributes to `n_hit` but is not listed.
    """
    is_exact = F.col("gaps") == 0
    hit_positions = F.collect_set(
        F.when(is_exact, F.sequence("start", F.col("end") - 1))
    )
    hits = (
        benchmark_matches(index, benchmark, window, slop)
        .groupBy("doc")
        .agg(
            F.size(F.array_distinct(F.flatten(hit_positions)))
            .cast("long")
            .alias("n_hit"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "items"
            ),
            F.sort_array(F.collect_set("item_id")).alias("near_items"),
        )
    )
    item_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("items", "near_items")
    ]
    report = index.lengths().join(hits, "doc", "left").fillna({"n_hit": 0})
    return report.select(decode_doc_id("doc"), "n_words", "n_hit", *item_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns.

    Null and empty texts never match. Rows with the same id, including null, are kept or dropped
    together.
    """
    matches = benchmark_matches(PhraseIndex.build(docs), benchmark, window, slop)
    contaminated = Lookup.computed(
        matches.select(F.col("doc").alias("key")).distinct(), "key"
    )
    return contaminated.join_few(wrap_with_key(docs, encode_doc_id()), "anti").select(
        "row.*"
    )
