"""Suggest a category for an article from its terms.

A term is evidence for a category to the extent that the category is more common among documents
containing the term than overall: `p * ln(p / prior)`, the category's contribution to the term's
information gain. The model is a table of each term's votes and does not have to fit in memory.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import has_text, unpack
from newsloom.functions.votes import VoteTable
from newsloom.operators import corpus
from newsloom.operators.joins import Lookup, broadcast_limit
from newsloom.session import materialise

# Pseudocount added to each document frequency, to down-weight terms seen only once or twice.
SMOOTHING = 2
# Votes are scaled to integers so that their sum does not depend on summation order.
VOTE_SCALE = 1_000_000
_VOTES_TYPE = "array<struct<category: string, vote: int>>"


class CategoryClassifier:
    """A classifier trained on the documents that are labelled with a category."""

    def __init__(self, documents: DataFrame, stop_words: Iterable[str]):
        self._stop_words = tuple(stop_words)
        labelled = documents.filter(has_text("category"))
        per_category = labelled.groupBy("category").agg(F.count("*").alias("size"))
        category_sizes = Lookup.computed(per_category, "category")
        most_common = F.max_by("category", F.struct("size", "category"))
        n_docs, self._commonest = category_sizes.table.agg(
            F.sum("size"), most_common
        ).first()

        cooccurrences = materialise(
            corpus.with_terms(labelled, self._stop_words)
            .select("category", F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term", "category")
            .agg(F.count("*").alias("n_both"))
        )
        n_both, doc_freq = F.col("n_both"), F.col("df")
        per_term = cooccurrences.groupBy("term").agg(F.sum(n_both).alias("df"))
        frequencies = Lookup.computed(per_term, "term", uses="df")
        prob = n_both / (doc_freq + SMOOTHING)
        vote = (VOTE_SCALE * prob * F.log(prob * F.lit(n_docs) / F.col("size"))).cast(
            "long"
        )
        term_stats = category_sizes.join(frequencies.join(cooccurrences))
        vote_struct = F.struct("category", vote.cast("int").alias("vote"))
        by_term = term_stats.filter(vote > 0).groupBy("term", "df")
        common, rare = _split_by_frequency(
            materialise(by_term.agg(F.collect_list(vote_struct).alias("votes")))
        )
        self._common = documents.sparkSession.sparkContext.broadcast(
            VoteTable.of(common.toArrow())
        )
        self._rare = Lookup.stored(rare, "term")

    def suggest(self, articles: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `keys`, which must uniquely identify a row, with the `suggested` category.

        Articles with no votes fall back to the most common category. Votes are summed within each
        article's row. Common terms' votes are broadcast, so only rare terms' votes are shuffled.
        """
        common = self._common

        @F.arrow_udf("numbers array<int>, others array<string>")
        def split_terms(terms: pa.Array) -> pa.Array:
            return common.value.divide(terms)

        @F.arrow_udf("string")
        def predict_category(term_ids: pa.Array, votes: pa.Array) -> pa.Array:
            return common.value.winners(term_ids, votes)

        terms = corpus.with_terms(articles, self._stop_words).select(
            *keys, unpack(split_terms("terms"))
        )
        if self._rare.n_bytes:
            terms = materialise(terms)
            rare_votes = self._rare.join(
                terms.select(*keys, F.explode("others").alias("term"))
            )
            evidence = terms.unionByName(rare_votes, allowMissingColumns=True)
        else:
            evidence = terms.withColumn("votes", F.lit(None).cast(_VOTES_TYPE))
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in ("numbers", "votes")
        )
        suggested = F.coalesce(
            predict_category("numbers", "votes"), F.lit(self._commonest)
        )
        return (
            evidence.groupBy(*keys)
            .agg(*agg_exprs)
            .select(*keys, suggested.alias("suggested"))
        )


def accuracy_report(suggestions: DataFrame) -> DataFrame:
    """Compute precision and recall per category from the `category` and `suggested` columns.

    Rows missing either value are excluded. A metric with a zero denominator is null.
    """
    labelled = suggestions.filter(has_text("category") & has_text("suggested"))
    labelled = labelled.withColumnRenamed("category", "filed")
    categories = F.explode(F.array_distinct(F.array("filed", "suggested")))
    is_actual, is_suggested = (
        F.col(name) == F.col("category") for name in ("filed", "suggested")
    )
    counts = (
        labelled.withColumn("category", categories)
        .groupBy("category")
        .agg(
            F.count_if(is_actual).alias("n_filed"),
            F.count_if(is_suggested).alias("n_suggested"),
            F.count_if(is_actual & is_suggested).alias("n_agreed"),
        )
    )
    precision, recall = (
        F.try_divide("n_agreed", total) for total in ("n_suggested", "n_filed")
    )
    return counts.withColumns({"precision": precision, "recall": recall})


def _split_by_frequency(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `(term, votes)` into the most frequent terms that fit in a broadcast, and the rest."""
    freq_bucket = F.floor(4 * F.log2("df"))
    n_bytes = F.aggregate(
        "votes",
        F.octet_length("term").cast("long") + 12,
        lambda total, vote: total + F.octet_length(vote["category"]) + 8,
    )
    bucket_sizes = sorted(votes.groupBy(freq_bucket).agg(F.sum(n_bytes)).collect())
    remaining_bytes = broadcast_limit(votes.sparkSession)
    while bucket_sizes and bucket_sizes[-1][1] <= remaining_bytes:
        remaining_bytes -= bucket_sizes.pop()[1]
    is_common = freq_bucket > (bucket_sizes[-1][0] if bucket_sizes else -1)
    return votes.filter(is_common).drop("df"), votes.filter(~is_common).drop("df")
