"""Near-duplicate detection: min-max hashing finds candidates, and full shingle sets verify them.

1. Collapse texts with identical shingle sets into one node, so exact duplicates add no more work.
2. Assign nodes to buckets by LSH banding of their signatures.
3. Compare each node with one hub, the best-connected node it shares a bucket with. This connects
   most of a cluster with one comparison per member, regardless of cluster size.
4. Search buckets that still span multiple components for edges between them. Pruning uses only
   exact bounds, so the result matches an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.bucket_tiles import TileSearch, multi_component_buckets
from newsloom.llm.components import connected_components
from newsloom.llm.documents import wrap_with_key, row_key
from newsloom.llm.shingles import Similarity
from newsloom.operators.joins import Lookup, lookup_join
from newsloom.session import (
    materialise,
    materialise_with_metrics,
    get_shuffle_partitions,
)

FIRST_QUOTA, QUOTA_GROWTH = 4, 16


@dataclass
class NearDuplicates:
    """Connected components of the similarity graph over documents with `doc_id` and `text`.

    Texts are not truncated. Null texts and texts without words never match. Each component keeps
    the row with the smallest id, nulls last, with ties broken by text hash. Other columns are
    ignored. Bucket members are compared in blocks of about `block_size`, which does not affect the
    result.
    """

    docs: DataFrame
    similarity: Similarity = Similarity()
    block_size: int = 512

    def components(self) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id, kept)` per row, the same for duplicate rows."""
        rows = self._rows_with_keepers()
        return rows.selectExpr(
            "key.doc_id",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "key = keeper AS kept",
        )

    def survivors(self) -> DataFrame:
        """Return one row per component with all its columns, also deduplicating identical rows."""
        by_key = self._rows_with_keepers().groupBy(
            "key", F.expr("key = keeper").alias("kept")
        )
        duplicates = Lookup.computed(
            by_key.count().filter("NOT kept OR count > 1"), "key", uses="count"
        )
        rows = wrap_with_key(self.docs, row_key())
        result = duplicates.join_few(rows, "anti").select("row")
        if not duplicates.table.filter("kept").isEmpty():
            canonical_row = F.min_by(
                "row", F.xxhash64(F.col("row").cast("string"))
            ).alias("row")
            deduplicated = (
                duplicates.join_few(rows)
                .filter("kept")
                .groupBy("key")
                .agg(canonical_row)
            )
            result = result.union(deduplicated.select("row"))
        return result.select("row.*")

    def _rows_with_keepers(self) -> DataFrame:
        nodes = self._nodes.drop("buckets").join(self._roots, "node", "left")
        nodes = materialise(nodes.withColumn("root", F.coalesce("root", "node")))
        components = nodes.groupBy("root").agg(
            F.min("key").alias("keeper"), F.sum("n_rows").alias("n_members")
        )
        canonical = Lookup.computed(
            components.filter("n_members > 1"), "root", uses="n_members"
        )
        canonical_by_digest = canonical.join(nodes).select(
            "set_digest", "keeper", "n_rows"
        )
        rows = self._signatures.drop("buckets")
        rows = Lookup.computed(canonical_by_digest, "set_digest", uses="n_rows").join(
            rows, "left"
        )
        return rows.withColumn("keeper", F.coalesce("keeper", "key"))

    @cached_property
    def _signatures(self) -> DataFrame:
        signatures = self.docs.select(
            row_key().alias("key"), self.similarity.signature("text")
        )
        return materialise(
            signatures.toDF("key", "signature").select("key", "signature.*")
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct shingle set, with a unique `node` id and its smallest row `key`."""
        by_set = self._signatures.filter("n_shingles > 0").groupBy(
            "set_digest", "n_shingles"
        )
        distinct_sets = by_set.agg(
            F.min("key").alias("key"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
        return materialise(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

    @cached_property
    def _members(self) -> DataFrame:
        """`(bucket, node, reach)` for multi-node buckets; `reach` sums a node's bucket sizes."""
        node_buckets = self._nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
        members = Lookup.computed(shared_buckets, "bucket", uses="count").join(
            node_buckets
        )
        total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
        return materialise(
            members.select("bucket", "node", total_bucket_size.alias("reach"))
        )

    @cached_property
    def _texts(self) -> DataFrame:
        """`(node, n_shingles, text)` for nodes that share a bucket. No other texts are shuffled."""
        candidates = self._nodes.join(
            self._members.select("node").distinct(), "node", "semi"
        )
        candidates = Lookup.computed(
            candidates.drop("buckets", "set_digest"), "key", uses="n_rows"
        )
        with_text = candidates.join_few(
            self.docs.select(row_key().alias("key"), "text")
        )
        return materialise(with_text.select("node", "n_shingles", "text").distinct())

    @cached_property
    def _roots(self) -> DataFrame:
        """`(node, root)` for every node except the smallest in each component."""
        roots = connected_components(self._confirmed(self._hub_pairs()))
        quota = FIRST_QUOTA
        pending, sketches = self._unsettled(self._divided(self._members, roots))
        search = TileSearch(self.similarity, self.block_size)
        while True:
            candidates = search.likely_links(pending.join(sketches, "node"), quota)
            pairs, n_pairs, has_more = materialise_with_metrics(
                candidates, F.count("*"), F.max("has_more")
            )
            if n_pairs:
                edges = self._confirmed(pairs.select("node", "other").distinct())
                roots = connected_components(roots.union(edges))
            if not has_more:
                return roots
            pending_buckets = pairs.filter("has_more").select("bucket").distinct()
            pending = self._divided(
                lookup_join(pending, pending_buckets, "bucket", "semi"), roots
            )
            quota *= QUOTA_GROWTH

    def _hub_pairs(self) -> DataFrame:
        hub = F.max(F.struct("reach", "node")).alias("hub")
        hubs = self._members.groupBy("bucket").agg(hub, F.count("*").alias("n_members"))
        candidate_hubs = Lookup.computed(hubs, "bucket", uses="n_members").join(
            self._members
        )
        pairs = candidate_hubs.groupBy("node").agg(F.max("hub")["node"].alias("other"))
        return materialise(pairs.filter("node != other"))

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter materialised candidate pairs to those that meet the similarity threshold.

        The join is salted so a hub's text is sent once to each task that needs it.
        """
        n_salts = get_shuffle_partitions(pairs.sparkSession)
        salted = pairs.withColumn("salt", F.pmod(F.xxhash64("node"), n_salts))
        texts = self._texts.select("node", "text")
        salted_keys = salted.select("other", "salt").distinct()
        other_texts = salted_keys.join(texts.toDF("other", "its_text"), "other")
        text_pairs = salted.join(texts, "node").join(other_texts, ["other", "salt"])
        compared = text_pairs.select(
            "node", "other", self.similarity.confirms("text", "its_text")
        )
        return (
            materialise(compared.toDF("node", "other", "linked"))
            .filter("linked")
            .drop("linked")
        )

    @staticmethod
    def _divided(members: DataFrame, roots: DataFrame) -> DataFrame:
        joined = members.select("bucket", "node").join(roots, "node", "left")
        return multi_component_buckets(
            materialise(joined.withColumn("root", F.coalesce("root", "node")))
        )

    def _unsettled(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return members of multi-component buckets that may still match, and their sketches."""
        members, max_outside = materialise_with_metrics(members, F.max("n_outside"))
        if (max_outside or 0) > self.block_size:
            is_hot_bucket = F.col("n_outside") > self.block_size
            hot_members = members.filter(is_hot_bucket)
            candidates = hot_members.join(self._loners(hot_members), "node", "anti")
            pruned = members.filter(~is_hot_bucket).unionByName(candidates)
            members = multi_component_buckets(
                materialise(pruned.select("bucket", "node", "root"))
            )
        sketch = self.similarity.sketch("text").alias("sketch")
        return members, materialise(
            self._texts_of(members).select("node", "n_shingles", sketch)
        )

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return nodes with too many unshared shingles to match any other node in `members`.

        Boilerplate shared by many pages creates hot buckets. Counting shingles prunes those pages
        in linear time, whereas pairwise comparison would be quadratic.
        """
        hashed = self._texts_of(members).withColumn(
            "hashes", self.similarity.hashes("text")
        )
        shingles = hashed.select(
            "node", "n_shingles", F.explode_outer("hashes").alias("shingle")
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            *(F.min(name).alias(name) for name in ("node", "n_shingles")),
            F.count("*").alias("n")
        )
        unshared = shingle_counts.filter("n = 1").groupBy("node", "n_shingles").count()
        size = F.col("n_shingles")
        return unshared.filter(
            ~self.similarity.reached_by(size - F.col("count"), size)
        ).select("node")

    def _texts_of(self, members: DataFrame) -> DataFrame:
        return self._texts.join(members.select("node").distinct(), "node", "semi")
