"""A positional inverted index over a corpus, with batch phrase search."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.documents import null_to_empty
from newsloom.operators.joins import Lookup, lookup_join
from newsloom.session import materialise, new_work_path

# All non-alphanumeric ASCII characters, listed individually so they compile to a lookup table.
_SEPARATORS = (
    "[" + "".join(f"\\x{n:02X}" for n in range(128) if not chr(n).isalnum()) + "]+"
)
# Words are never empty, so the empty string is safe to use as the end-of-document marker.
_END_TOKEN = ""
_NULL_ID_SENTINEL = -(2**63)


def split_words(text: Column | str) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, preserving case."""
    return F.array_remove(F.split(null_to_empty(text), _SEPARATORS), "")


def term_of(word: Column) -> Column:
    """Hash a word to its 64-bit term id, lower-casing only the ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    ascii_lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowercased))


def encode_doc_id() -> Column:
    """Encode `doc_id` as the index's `doc` key. All null ids map to the minimum long value."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def decode_doc_id(doc: str) -> Column:
    """Convert a `doc` key back to a nullable `doc_id`; the inverse of `encode_doc_id`."""
    return F.nullif(doc, F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


@dataclass(frozen=True)
class PhraseIndex:
    """An index with one `(term, doc, position)` posting per word, plus an end marker per document.

    The index is partitioned by document: each task sorts its own postings by term and writes them
    as one segment. Building it therefore needs no shuffle, and frequent words cause no skew.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index the `text` column into a new directory, by default under the shared work path."""
        path = path or new_work_path(docs.sparkSession, "phrase-index")
        exploded_words = F.posexplode(
            F.array_append(split_words("text"), _END_TOKEN)
        ).alias("position", "word")
        words = docs.select(encode_doc_id().alias("doc"), exploded_words)
        postings = words.select(term_of(F.col("word")).alias("term"), "doc", "position")
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load a previously built index from `path`."""
        return cls(spark.read.schema("term long, doc long, position int").parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count of each document as `(doc, n_words)`."""
        end_markers = self.postings.filter(F.col("term") == term_of(F.lit(_END_TOKEN)))
        return end_markers.groupBy("doc").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Match distinct `(phrase, terms)` rows and return `(doc, phrase, start, end, gaps)`.

        A match contains the phrase's terms in order, with at most `slop` intervening words. `gaps`
        is the minimum number of intervening words (0 for an exact match). `end` is exclusive.

        The posting lists of each phrase's two rarest terms are intersected first, so the longer
        lists of its other terms are shuffled only for the few remaining candidate documents.
        """
        candidates = materialise(self._intersect_rarest(self._plans(phrases), slop))
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        terms = candidates.select(
            "*", F.size("terms").alias("length"), exploded_terms
        ).drop("terms")
        probes = _explode_positions(
            terms, F.col("offset") - F.col("anchor_offset"), slop
        )
        candidate_docs = Lookup.computed(
            candidates.groupBy("doc").count(), "doc", uses="count"
        )
        matched_terms = _intersect(
            probes, candidate_docs.join_few(self.postings, "semi")
        )

        aligned_hit = F.struct(
            "offset", (F.col("position") - F.col("offset")).alias("start")
        )
        hits_by_anchor = matched_terms.groupBy("doc", "phrase", "length", "anchor").agg(
            F.sort_array(F.collect_list(aligned_hit)).alias("found")
        )
        first_term_hits = F.filter("found", lambda hit: hit["offset"] == 0)
        starts = hits_by_anchor.withColumn("start", F.explode(first_term_hits["start"]))
        matches = starts.withColumn("gaps", _min_gaps()).filter(F.col("gaps") <= slop)
        return matches.groupBy("doc", "phrase", "start").agg(
            F.min(F.col("start") + F.col("length") + F.col("gaps")).alias("end"),
            F.min("gaps").alias("gaps"),
        )

    def _plans(self, phrases: DataFrame) -> DataFrame:
        """Find the two rarest terms and their distance for each phrase whose terms all occur."""
        terms = materialise(
            phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
        )
        term_lookup = Lookup.computed(
            terms.groupBy("term").count(), "term", uses="count"
        )
        frequencies = (
            term_lookup.join(self.postings.select("term"), "semi")
            .groupBy("term")
            .count()
        )
        terms_with_counts = lookup_join(terms, frequencies, "term", "left")
        ranked = terms_with_counts.groupBy("phrase").agg(
            F.sort_array(F.collect_list(F.struct("offset", "term")))["term"].alias(
                "terms"
            ),
            F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                "by_rarity"
            ),
        )
        rarest = F.col("by_rarity")[0]
        second_rarest = F.coalesce(F.get("by_rarity", 1), rarest)
        pair = F.struct(
            rarest["term"].alias("term"),
            second_rarest["term"].alias("second"),
            (second_rarest["offset"] - rarest["offset"]).alias("distance"),
        )
        matchable = ranked.filter(rarest["count"].isNotNull())
        anchor_offset = rarest["offset"].alias("anchor_offset")
        return materialise(
            matchable.select("phrase", "terms", anchor_offset, pair.alias("pair"))
        )

    def _intersect_rarest(self, plans: DataFrame, slop: int) -> DataFrame:
        """Join each plan to every `doc` and `anchor` position where its two rarest terms match.

        Overlapping phrases usually share their two rarest terms, so each pair is intersected once.
        """
        pairs = plans.select("pair.term", "pair").distinct()
        anchors = Lookup.computed(pairs, "term").join(self.postings)
        anchors = anchors.selectExpr(
            "doc", "position AS anchor", "pair", "pair.second AS term"
        )
        second_terms = Lookup.computed(
            plans.selectExpr("pair.second AS term").distinct(), "term"
        )
        probes = _explode_positions(anchors, F.col("pair.distance"), slop)
        matches = _intersect(probes, second_terms.join(self.postings, "semi"))
        return lookup_join(
            matches.select("doc", "anchor", "pair").distinct(), plans, "pair"
        )


def _explode_positions(terms: DataFrame, distance: Column, slop: int) -> DataFrame:
    """Emit a row per candidate `position` of a term `distance` from `anchor`, allowing `slop`."""
    nearest = F.col("anchor") + distance
    farthest = nearest + F.signum(distance).cast("int") * slop
    return terms.withColumn("position", F.explode(F.sequence(nearest, farthest)))


def _intersect(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep the probes that match a posting. Postings are unique, so the join has no hot keys."""
    return probes.join(postings, ["doc", "position", "term"], "semi")


def _min_gaps() -> Column:
    """Count gaps by greedily matching the terms in `found` from `start`; null if one is missing."""

    def match_next_term(acc: Column, hit: Column) -> Column:
        is_next_term = (hit["offset"] == acc["offset"] + 1) & (
            hit["start"] >= acc["start"]
        )
        return F.when(is_next_term, hit).otherwise(acc)

    def count_gaps(acc: Column) -> Column:
        return F.when(
            acc["offset"] == F.col("length") - 1, acc["start"] - F.col("start")
        )

    return F.aggregate(
        "found",
        F.struct(F.lit(0).alias("offset"), "start"),
        match_next_term,
        count_gaps,
    )
