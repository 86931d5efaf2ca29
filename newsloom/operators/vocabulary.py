"""Word counts and co-occurrence statistics underlying word vector training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import count_terms
from newsloom.operators import corpus
from newsloom.operators.joins import Lookup
from newsloom.operators.ranking import add_global_row_number


def count_words(articles: DataFrame, min_count: int = 0) -> DataFrame:
    """Return `(word, n_occurrences, n_docs)` for words that occur at least `min_count` times."""
    # Pre-aggregate within each document to avoid shuffling a row per document and word.
    term_counts = corpus.with_words(articles).select(
        count_terms("words").alias("tally")
    )
    per_word = corpus.explode_term_counts(term_counts).groupBy(
        F.col("term").alias("word")
    )
    counts = per_word.agg(
        F.sum("tf").alias("n_occurrences"), F.count("*").alias("n_docs")
    )
    return counts.filter(F.col("n_occurrences") >= min_count)


def find_out_of_vocabulary_words(
    articles: DataFrame, vectors: DataFrame, min_count: int
) -> DataFrame:
    """Return the `count_words` rows for words missing from `vectors`."""
    return count_words(articles, min_count).join(vectors, "word", "anti")


def build_vocabulary(articles: DataFrame, min_count: int = 0) -> DataFrame:
    """Return the vocabulary as `(word, word_no, n_occurrences, n_docs)`.

    `word_no` is a zero-based index ordered by descending count, then by word.
    """
    word_counts = count_words(articles, min_count)
    indexed = add_global_row_number(
        word_counts, [F.desc("n_occurrences"), "word"], "word_no"
    )
    return indexed.select("word", "word_no", "n_occurrences", "n_docs")


def count_context_pairs(sentences: DataFrame, window: int) -> DataFrame:
    """Count word pairs at most `window` positions apart within each row's `words` array.

    Returns `(word, context_word, n_pairs)`. Each unordered pair is counted once and then emitted in
    both directions, which halves the shuffle size.
    """
    words = F.col("words")
    position = F.col("position")
    right_context = F.array(
        *[F.get(words, position + offset) for offset in range(1, window + 1)]
    )
    pairs = (
        sentences.select(words, F.posexplode_outer(words).alias("position", "left"))
        .select("left", F.explode(right_context).alias("right"))
        .filter(F.col("right").isNotNull())
    )
    low = F.col("low")
    high = F.col("high")
    pair_count = F.col("count")
    unordered_pairs = pairs.groupBy(
        F.least("left", "right").alias("low"), F.greatest("left", "right").alias("high")
    ).count()
    symmetric_pairs = unordered_pairs.withColumn(
        "word", F.explode(F.array_distinct(F.array(low, high)))
    )
    return symmetric_pairs.select(
        "word",
        F.when(F.col("word") == low, high).otherwise(low).alias("context_word"),
        F.when(low == high, 2 * pair_count).otherwise(pair_count).alias("n_pairs"),
    )


def compute_context_pmi(
    articles: DataFrame, window: int = 5, min_pairs: int = 5
) -> DataFrame:
    """Compute pointwise mutual information (PMI) for context pairs seen at least `min_pairs` times.

    Each word's marginal count is derived from its positions alone, so rare pairs can be filtered
    out immediately after aggregation.
    """
    sentences = corpus.with_words(articles).select("words")
    positions = sentences.select(
        F.array_size("words").alias("length"),
        F.posexplode_outer("words").alias("before", "word"),
    ).filter(F.col("word").isNotNull())
    n_words_after = F.col("length") - F.col("before") - 1
    n_contexts = F.least("before", F.lit(window)) + F.least(
        n_words_after, F.lit(window)
    )
    totals = positions.groupBy("word").agg(F.sum(n_contexts).alias("total"))
    totals_lookup = Lookup.computed(totals, "word", uses="total")
    total_pairs = totals_lookup.table.agg(F.sum("total")).first()[0] or 0

    pairs = count_context_pairs(sentences, window).filter(F.col("n_pairs") >= min_pairs)
    # Counts are symmetric, so swapping the word columns yields the same pairs for the second join.
    swapped = totals_lookup.join(totals_lookup.rereadable(pairs)).select(
        F.col("context_word").alias("word"),
        F.col("word").alias("context_word"),
        "n_pairs",
        F.col("total").alias("context_total"),
    )
    lift = (
        F.col("n_pairs")
        / F.col("total")
        * (F.lit(total_pairs) / F.col("context_total"))
    )
    return totals_lookup.join(swapped).select(
        "word", "context_word", "n_pairs", F.log(lift).alias("pmi")
    )
