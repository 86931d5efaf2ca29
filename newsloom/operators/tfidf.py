"""TF-IDF without feature hashing, and the keyword extraction and search built on it."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from newsloom.functions.blocks import RANK_SCALE
from newsloom.functions.expressions import unpack
from newsloom.functions.text import inverse_document_frequency, count_terms
from newsloom.functions.vectors import as_lists
from newsloom.operators import corpus
from newsloom.operators.joins import Lookup, lookup_join
from newsloom.operators.ranking import (
    desc_rounded,
    add_global_row_number,
    get_top_k_per_key,
)
from newsloom.session import materialise, materialise_with_metrics

# Number of candidate terms each batch emits per group for every requested keyword. Higher values
# tighten the bounds on the remaining terms but do not affect the results.
CANDIDATES_PER_KEYWORD = 10


def compute_term_idf(
    articles: DataFrame, stop_words: Iterable[str], n_docs: int
) -> DataFrame:
    """Return `(term, df, n_docs, idf)` for every term in a corpus of `n_docs` articles."""
    distinct_terms = F.array_distinct("terms")
    return _build_idf_table(
        corpus.with_terms(articles, stop_words), distinct_terms, n_docs
    )


class TermIndex:
    """Term counts for a corpus, tokenised once and weighted by the IDF of that same corpus.

    `articles` must have a unique `doc_id` and an `article` column. Other columns are preserved for
    grouping. Each document's counts are stored in a single row, and are exploded to one row per
    term only between two shuffles.
    """

    def __init__(self, articles: DataFrame, stop_words: Iterable[str]):
        self._stop_words = tuple(stop_words)
        self._documents, self._n_docs = materialise_with_metrics(
            self._tallied(articles), F.count("*")
        )
        idf = _build_idf_table(self._documents, F.col("tally.terms"), self._n_docs)
        self._idf = Lookup.computed(idf.drop("n_docs"), "term", uses="df")

    def weights(self) -> DataFrame:
        """Return `tf`, `tfidf` and the L2-normalised `weight` per document and distinct term."""
        return _compute_normalised_weights(
            self._documents, "doc_id", self._recurring_idf, self._highest_idf
        )

    def document_keywords(self, k: int) -> DataFrame:
        """Return the top `k` terms by TF-IDF for each document.

        Terms that cannot reach the top `k` are pruned within the document's row, before the sort.
        """
        candidates = self._idf.rereadable(
            _prune_keyword_candidates(self._documents, self._idf.at_hand, k)
        )
        weighted = _add_tfidf(corpus.explode_term_counts(candidates), self._idf)
        top_terms = get_top_k_per_key(
            weighted, ["doc_id"], [desc_rounded("tfidf"), "term"], k
        )
        return top_terms.select("doc_id", "place", "term", "tfidf")

    def group_keywords(self, group_col: str, k: int) -> DataFrame:
        """Return the top `k` terms by mean weight for each non-null value of `group_col`.

        The mean is over all documents in the group; `n_docs` counts those containing the term.
        Terms that provably cannot reach the top `k` are pruned before their sums are shuffled.
        """
        documents = self._documents.where(F.col(group_col).isNotNull())
        group_sizes = documents.groupBy(group_col).agg(F.count("*").alias("group_size"))
        weights = _compute_normalised_weights(
            documents, "doc_id", self._recurring_idf, self._highest_idf
        )
        # Arrow cannot group by lists or structs.
        is_atomic = isinstance(
            documents.select(group_col).schema[0].dataType, AtomicType
        )
        if is_atomic and not self._rows_share_lengths:
            shortlists = F.broadcast(self._shortlists(documents, group_col, k).at_hand)
            is_candidate = F.isnull("shortlist") | F.array_contains(
                "shortlist", F.col("term")
            )
            weights = weights.join(shortlists, group_col, "left").where(is_candidate)
        per_term = weights.groupBy(group_col, "term")
        totals = per_term.agg(
            F.sum("weight").alias("total"), F.count("*").alias("n_docs")
        )
        with_sizes = lookup_join(totals, group_sizes, group_col)
        scores = with_sizes.withColumn("score", F.col("total") / F.col("group_size"))
        top_terms = get_top_k_per_key(
            scores, [group_col], [desc_rounded("score"), "term"], k
        )
        return top_terms.select(group_col, "place", "term", "score", "n_docs")

    def search(self, searches: DataFrame, k: int) -> DataFrame:
        """Return each search's top `k` documents by positive cosine similarity to its `phrase`."""
        phrases = materialise(
            self._tallied(corpus.as_articles(searches, "phrase")).drop("phrase")
        )
        coefficient = (F.col("weight") * F.col("idf")).alias("worth")
        query_terms = _compute_normalised_weights(
            phrases, "search_id", self._idf
        ).select("term", "search_id", coefficient)
        scores = (
            Lookup.computed(query_terms, "term")
            .join(corpus.explode_term_counts(self._documents))
            .join(self._lengths(self._documents, "doc_id"), "doc_id")
            .groupBy("doc_id", "search_id")
            .agg(
                F.sum(_normalise_by_length(F.col("tf") * F.col("worth"))).alias("score")
            )
            .where(F.col("score") > 0)
        )
        top_docs = get_top_k_per_key(
            scores, ["search_id"], [desc_rounded("score"), "doc_id"], k
        )
        return top_docs.select("search_id", "place", "doc_id", "score")

    @cached_property
    def _highest_idf(self) -> float:
        return self._idf.table.agg(F.max("idf")).first()[0] or 0.0

    @cached_property
    def _recurring_idf(self) -> Lookup:
        """IDF lookup for terms with `df > 1`, which is sufficient for the indexed documents.

        Single-document terms, usually at least half of the vocabulary, all have the maximum IDF.
        """
        recurring = Lookup.stored(self._idf.table.where(F.col("df") > 1), "term")
        # The small-table path does not regroup by `doc_id`, so rows could not share an L2 norm.
        if recurring.is_small and self._rows_share_lengths:
            return self._idf
        return replace(recurring, uses="df")

    @cached_property
    def _rows_share_lengths(self) -> bool:
        """Whether duplicate `doc_id` rows share one L2 norm, as they do with a large vocabulary."""
        ids = self._documents.select("doc_id").distinct()
        return not self._idf.is_small and ids.count() < self._n_docs

    def _tallied(self, articles: DataFrame) -> DataFrame:
        terms = corpus.with_terms(articles, self._stop_words)
        return terms.withColumn("tally", count_terms("terms")).drop("article", "terms")

    def _lengths(self, term_counts: DataFrame, key: str) -> DataFrame:
        """Compute L2 norms as `length`. Map-side aggregation shuffles one row per document."""
        sum_of_squares = F.sum(F.col("tfidf") * F.col("tfidf"))
        weighted = _add_tfidf(corpus.explode_term_counts(term_counts), self._idf)
        return weighted.groupBy(key).agg(F.sqrt(sum_of_squares).alias("length"))

    def _shortlists(self, documents: DataFrame, group_col: str, k: int) -> Lookup:
        """Build a `shortlist` guaranteed to contain each group's top `k` terms, where bounds allow.

        A term is pruned if the upper bound on its summed weight is below the lower bounds of `k`
        other terms by more than the score rounding tolerance.
        """
        n_candidates = CANDIDATES_PER_KEYWORD * k
        small_idf = self._recurring_idf.at_hand
        batch_bounds = _compute_batch_candidates(
            documents, group_col, small_idf, self._highest_idf, n_candidates
        )
        sums = [
            F.sum(name).alias(name) for name in ("least", "lead", "cutoff", "n_members")
        ]
        bounds = batch_bounds.groupBy("group", "term").agg(*sums)
        candidates = get_top_k_per_key(
            bounds, ["group"], [F.isnotnull("term"), F.desc("lead")], n_candidates + 1
        )
        kth_lower_bound = F.get(F.sort_array(F.collect_list("least"), asc=False), k - 1)
        groups = candidates.groupBy("group").agg(
            (
                kth_lower_bound - F.sum("cutoff") - F.sum("n_members") * 2 / RANK_SCALE
            ).alias("needed"),
            F.collect_list(F.struct("term", "lead")).alias("leaders"),
            F.sum("n_members").alias("n_members"),
        )
        shortlist = F.filter(
            "leaders", lambda candidate: candidate["lead"] >= F.col("needed")
        )["term"]
        # Pruning is safe only if no unreported or lower-ranked term can reach the top k.
        prunable_groups = groups.where(
            (F.col("needed") > 0) & (F.size(shortlist) < n_candidates)
        )
        shortlists = prunable_groups.select(
            F.col("group").alias(group_col), shortlist.alias("shortlist"), "n_members"
        )
        return Lookup.computed(shortlists, group_col, uses="n_members")


def _add_tfidf(
    counts: DataFrame, idf: Lookup, default_idf: float | None = None
) -> DataFrame:
    """Add `idf` and `tfidf`. Unmatched terms get `default_idf`, or are dropped if it is `None`."""
    joined = idf.join(counts, "inner" if default_idf is None else "left").drop("df")
    with_idf = joined.withColumn("idf", F.coalesce("idf", F.lit(default_idf)))
    return with_idf.withColumn("tfidf", F.col("tf") * F.col("idf"))


def _compute_normalised_weights(
    term_counts: DataFrame, key: str, idf: Lookup, default_idf: float | None = None
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights from materialised term counts, looking up each IDF once.

    If the IDF table is broadcast, the lookup happens within the row. Otherwise only rare terms are
    exploded and joined. A single shuffle then regroups them with the document's common terms,
    which stay packed in one numeric row.
    """
    if idf.is_small:
        with_norms = _compute_tfidf_in_row(term_counts, idf.table, default_idf)
    else:
        common_terms = add_global_row_number(
            idf.at_hand, [F.desc("df"), "term"], "term_id"
        )
        rare_terms = corpus.explode_term_counts(term_counts).join(
            idf.at_hand, "term", "anti"
        )
        combined = _pack_common_terms(term_counts, common_terms).unionByName(
            _add_tfidf(idf.rereadable(rare_terms), idf, default_idf),
            allowMissingColumns=True,
        )
        squares = F.coalesce("common_part.squares", F.col("tfidf") * F.col("tfidf"))
        norm = F.sqrt(F.sum(squares).over(Window.partitionBy(key)))
        with_norms = _explode_common_terms(
            combined.withColumn("length", norm), common_terms
        )
    return with_norms.withColumn("weight", _normalise_by_length(F.col("tfidf")))


def _compute_tfidf_in_row(
    term_counts: DataFrame, small_idf: DataFrame, default_idf: float | None
) -> DataFrame:
    """Return one row per known term, with `idf`, `tfidf` and its document's L2 norm (`length`)."""
    broadcast_idf = term_counts.sparkSession.sparkContext.broadcast(
        small_idf.select("term", "idf").toArrow()
    )

    @F.arrow_udf("idfs array<double>, length double")
    def compute_idfs_and_norm(terms: pa.Array, totals: pa.Array) -> pa.Array:
        idfs = broadcast_idf.value["idf"].take(
            pc.index_in(terms.flatten(), broadcast_idf.value["term"])
        )
        idfs = idfs.fill_null(pa.scalar(default_idf, pa.float64()))
        n_terms, doc_indices, counts = _flatten_term_counts(totals)
        squared_norms = np.bincount(
            doc_indices, (counts * idfs.fill_null(0).to_numpy()) ** 2, len(terms)
        )
        fields = as_lists(n_terms, idfs.combine_chunks()), np.sqrt(squared_norms)
        return pa.StructArray.from_arrays(fields, ["idfs", "length"])

    idfs_and_norm = compute_idfs_and_norm("tally.terms", "tally.totals")
    counts_with_idfs = F.col("tally").withField("idf", idfs_and_norm["idfs"])
    with_norms = term_counts.withColumns(
        {"tally": counts_with_idfs, "length": idfs_and_norm["length"]}
    )
    known_terms = corpus.explode_term_counts(with_norms, "idf").where(
        F.isnotnull("idf")
    )
    return known_terms.withColumn("tfidf", F.col("tf") * F.col("idf"))


def _pack_common_terms(term_counts: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Replace `tally` with the `ids`, `counts` and summed TF-IDF `squares` of its common terms."""
    idf_by_id = (
        common_terms.select("term_id", "term", "idf").toArrow().sort_by("term_id")
    )
    broadcast_idf = term_counts.sparkSession.sparkContext.broadcast(
        idf_by_id.drop_columns("term_id")
    )

    @F.arrow_udf("ids array<int>, counts array<int>, squares double")
    def encode_terms(terms: pa.Array, totals: pa.Array) -> pa.Array:
        ids = (
            pc.index_in(terms.flatten(), broadcast_idf.value["term"])
            .fill_null(-1)
            .to_numpy()
        )
        _, doc_indices, counts = _flatten_term_counts(totals)
        is_common = ids >= 0
        ids = ids[is_common]
        doc_indices = doc_indices[is_common]
        counts = counts[is_common].astype(np.int32)
        tfidfs = counts * broadcast_idf.value["idf"].to_numpy()[ids]
        sum_of_squares = np.bincount(doc_indices, tfidfs**2, len(terms)).astype(float)
        n_common = np.bincount(doc_indices, minlength=len(terms))
        fields = as_lists(n_common, ids), as_lists(n_common, counts), sum_of_squares
        return pa.StructArray.from_arrays(fields, ["ids", "counts", "squares"])

    return term_counts.withColumn(
        "common_part", encode_terms("tally.terms", "tally.totals")
    ).drop("tally")


def _explode_common_terms(combined: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Explode each `common_part` to one row per term, matching the schema of the rare-term rows."""
    exploded = combined.select(
        "*", F.posexplode_outer("common_part.ids").alias("term_no", "term_id")
    )
    term_lookup = common_terms.select(
        "term_id", F.struct("term", "idf").alias("common_term")
    )
    decoded = exploded.join(F.broadcast(term_lookup), "term_id", "left").withColumns(
        {
            "term": F.coalesce("term", "common_term.term"),
            "idf": F.coalesce("idf", "common_term.idf"),
            "tf": F.coalesce("tf", F.col("common_part.counts")[F.col("term_no")]),
        }
    )
    terms = decoded.where(F.isnotnull("term")).withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    )
    return terms.drop("common_part", "common_term", "term_no", "term_id")


def _prune_keyword_candidates(
    term_counts: DataFrame, small_idf: DataFrame, k: int
) -> DataFrame:
    """Return `(doc_id, tally)` with the top `k` terms in `small_idf` and all unmatched terms."""
    broadcast_idf = term_counts.sparkSession.sparkContext.broadcast(
        small_idf.select("term", "idf").toArrow()
    )

    @F.arrow_udf("terms array<string>, totals array<int>")
    def prune_terms(terms: pa.Array, totals: pa.Array) -> pa.Array:
        idfs = broadcast_idf.value["idf"].take(
            pc.index_in(terms.flatten(), broadcast_idf.value["term"])
        )
        n_terms, doc_indices, counts = _flatten_term_counts(totals)
        scores = np.rint(counts * idfs.to_numpy() * RANK_SCALE)
        # NaN scores sort last. Ties keep their order in `tally`, which is sorted by term.
        order = np.lexsort((-scores, doc_indices))
        keep_mask = np.isnan(scores)
        keep_mask[
            order[
                np.arange(len(doc_indices)) - (n_terms.cumsum() - n_terms)[doc_indices]
                < k
            ]
        ] = True
        n_kept = np.bincount(doc_indices[keep_mask], minlength=len(terms))
        batch_cumsum = np.append(0, counts[keep_mask].cumsum())
        doc_cumsum = (
            batch_cumsum[1:] - batch_cumsum[n_kept.cumsum() - n_kept].repeat(n_kept)
        ).astype(np.int32)
        fields = as_lists(n_kept, terms.flatten().filter(keep_mask)), as_lists(
            n_kept, doc_cumsum
        )
        return pa.StructArray.from_arrays(fields, ["terms", "totals"])

    pruned = F.struct(prune_terms("tally.terms", "tally.totals").alias("tally"))
    return term_counts.select("doc_id", unpack(pruned))


def _compute_batch_candidates(
    documents: DataFrame,
    group_col: str,
    small_idf: DataFrame,
    max_idf: float,
    n_candidates: int,
) -> DataFrame:
    """Compute bounds on each group's summed term weights, independently for each Arrow batch.

    A summary row with a null `term` holds the group's `n_members` and a `cutoff` that only its top
    `n_candidates` terms can exceed. Each of those terms has its own row, with lower bound `least`
    and upper bound `cutoff + lead`.
    """
    broadcast_idf = documents.sparkSession.sparkContext.broadcast(
        small_idf.select("term", "idf").toArrow()
    )
    term_counts = documents.select(
        F.col(group_col).alias("group"), "tally.terms", "tally.totals"
    )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].dictionary_encode()
            terms = batch["terms"].flatten().dictionary_encode()
            idf_indices = pc.index_in(
                terms.dictionary, broadcast_idf.value["term"]
            ).take(terms.indices)
            idfs = broadcast_idf.value["idf"].take(idf_indices).to_numpy()
            _, doc_indices, counts = _flatten_term_counts(batch["totals"])
            lower_bounds, upper_bounds = _compute_weight_bounds(
                doc_indices, counts, idfs, max_idf
            )
            keys = {"group": groups.indices.take(doc_indices), "term": terms.indices}
            bounds = pa.table({**keys, "least": lower_bounds, "most": upper_bounds})
            bound_sums = bounds.group_by([*keys], use_threads=False).aggregate(
                [("least", "sum"), ("most", "sum")]
            )
            rows = _select_candidates_and_cutoffs(
                bound_sums.to_pandas(), np.bincount(groups.indices), n_candidates
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "group": groups.dictionary.take(pa.array(rows["group"])),
                    "term": terms.dictionary.take(pa.array(rows["term"], pa.int32())),
                    "n_members": pa.array(rows["n_members"], pa.int64()),
                    **{
                        name: pa.array(rows[name])
                        for name in ("cutoff", "least", "lead")
                    },
                }
            )

    schema = (
        term_counts.select("group")
        .schema.add("term", "string")
        .add("n_members", "long")
    )
    for name in ("cutoff", "least", "lead"):
        schema.add(name, "double")
    return term_counts.mapInArrow(compute_bounds, schema)


def _select_candidates_and_cutoffs(
    bound_sums: pd.DataFrame, group_sizes: np.ndarray, n_candidates: int
) -> pd.DataFrame:
    """Build a batch's rows for `_compute_batch_candidates`, with 0-based group and term indices."""
    ranked = bound_sums.sort_values("most_sum", ascending=False).groupby("group")
    groups = pd.DataFrame({"n_members": group_sizes}).rename_axis("group")
    first_excluded = ranked.nth(n_candidates).set_index("group")
    groups["cutoff"] = first_excluded["most_sum"].reindex(groups.index, fill_value=0)
    candidates = ranked.head(n_candidates)
    margin = candidates["most_sum"] - candidates["group"].map(groups["cutoff"])
    return pd.concat(
        [
            groups.reset_index(),
            candidates.assign(least=candidates["least_sum"], lead=margin),
        ]
    )


def _compute_weight_bounds(
    doc_indices: np.ndarray, counts: np.ndarray, idfs: np.ndarray, max_idf: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each term's normalised weight. Unknown `idfs` are NaN."""
    min_tfidf = counts * np.nan_to_num(idfs)
    max_tfidf = counts * np.nan_to_num(idfs, nan=max_idf)
    max_norms = np.sqrt(np.bincount(doc_indices, max_tfidf**2))[doc_indices]
    min_norms = np.sqrt(
        np.bincount(doc_indices, min_tfidf**2)[doc_indices]
        + (max_tfidf - min_tfidf) ** 2
    )
    lower_bounds = np.divide(min_tfidf, max_norms, out=min_tfidf, where=max_norms > 0)
    upper_bounds = np.divide(max_tfidf, min_norms, out=max_tfidf, where=min_norms > 0)
    return lower_bounds, upper_bounds


def _flatten_term_counts(totals: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode cumulative `totals` into terms per document, document indices and term counts."""
    n_terms = totals.value_lengths().to_numpy()
    running_totals = totals.flatten().to_numpy()
    doc_indices = np.repeat(np.arange(len(totals)), n_terms)
    counts = np.where(
        np.diff(doc_indices, prepend=-1),
        running_totals,
        np.diff(running_totals, prepend=0),
    )
    return n_terms, doc_indices, counts


def _build_idf_table(
    documents: DataFrame, distinct_terms: Column, n_docs: int
) -> DataFrame:
    frequencies = (
        documents.select(F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"), F.lit(n_docs).cast("bigint").alias("n_docs"))
    )
    return frequencies.withColumn(
        "idf", inverse_document_frequency(F.col("df"), F.col("n_docs"))
    )


def _normalise_by_length(value: Column) -> Column:
    """Divide `value` by the row's L2 norm (`length`), returning 0 if the norm is zero."""
    return F.coalesce(F.try_divide(value, "length"), F.lit(0.0))
