"""Remove boilerplate lines that repeat across a site's pages, such as menus and notices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind
from newsloom.llm.documents import wrap_with_key, null_to_empty, unwrap_rows
from newsloom.operators.joins import Lookup


@dataclass(frozen=True)
class BoilerplateRule:
    """Classifies a line as boilerplate if it appears on more than `max_share` of a host's pages.

    It must also appear on at least `min_pages` pages, or every line of a small site would qualify.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are never boilerplate. `host` is a column name or an expression such as a URL's host.

    Each row counts as a page, including duplicate rows and rows with null or empty text. A line is
    counted once per page. Rows with a null host are grouped as a single host.

    If `count_copies` is false, rows with the same host and text count as one page, so duplicates of
    a document cannot cause its own lines to be classified as boilerplate.
    """

    host: Column | str = "source"
    max_share: float = 0.02
    min_pages: int = 3
    count_copies: bool = True

    def lines(self, docs: DataFrame) -> DataFrame:
        """Return boilerplate as `(host, line, n_pages, share)`; `line` is a hash of host and line."""
        host = self._host().alias("host")
        content_hash = F.xxhash64("text").alias("content")
        n_pages = F.count("*") if self.count_copies else F.count_distinct("content")
        pages = docs.select(host, content_hash, "text")
        totals = pages.groupBy("host").agg(n_pages.alias("host_pages"))
        exploded_lines = F.explode(
            F.array_distinct(F.transform(_split_lines(), _trim_line))
        ).alias("line")
        page_lines = pages.select("host", "content", exploded_lines).filter(
            F.col("line") != ""
        )
        counts = page_lines.groupBy("host", _line_digest()).agg(
            n_pages.alias("n_pages")
        )
        host_lookup = Lookup.computed(totals, "host", uses="host_pages")
        repeated = host_lookup.join(
            host_lookup.rereadable(counts.filter(F.col("n_pages") >= self.min_pages))
        )
        shares = repeated.withColumn("share", F.col("n_pages") / F.col("host_pages"))
        return shares.filter(F.col("share") > self.max_share).select(
            "host.host", "line", "n_pages", "share"
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate from `text`, keeping all rows, and add or replace `n_dropped_lines`.

        Remaining lines keep their order and content, and null text stays null. Requires `doc_id`.
        """
        return unwrap_rows(self._stripped(docs), "text", "n_dropped_lines")

    def keep_content(self, docs: DataFrame) -> DataFrame:
        """Like `strip`, but add no column and drop pages that contained only boilerplate."""
        has_content = (F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")
        return unwrap_rows(self._stripped(docs).filter(has_content), "text")

    def _stripped(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate, shuffling text once. Matching shuffles only hashes and line numbers."""
        page_key = F.struct("doc_id", F.xxhash64(self._host(), "text").alias("content"))
        exploded_lines = F.posexplode(_split_lines()).alias("line_no", "line")
        pages = docs.select(page_key.alias("key"), self._host().alias("host"), "text")
        line_hashes = pages.select("key", "host", exploded_lines).select(
            "key", "line_no", _line_digest()
        )
        boilerplate_lookup = Lookup.computed(
            self.lines(docs).select("line", "n_pages"), "line", "n_pages"
        )
        dropped = boilerplate_lookup.join(line_hashes, "semi").groupBy("key")
        dropped = dropped.agg(F.collect_set("line_no").alias("dropped"))

        def rebuild_text(lines: Column) -> Column:
            indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
            return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

        cleaned_text = F.when(
            F.isnotnull("dropped"), bind(_split_lines("row.text"), rebuild_text)
        )
        return (
            wrap_with_key(docs, page_key)
            .join(dropped.hint("shuffle_hash"), "key", "left")
            .select(
                "row",
                cleaned_text.otherwise(F.col("row.text")).alias("text"),
                F.coalesce(F.array_size("dropped"), F.lit(0))
                .cast("long")
                .alias("n_dropped_lines"),
            )
        )

    def _host(self) -> Column:
        """Wrap the host in a struct to make it a null-safe join key."""
        host = F.col(self.host) if isinstance(self.host, str) else self.host
        return F.struct(host.cast("string").alias("host"))


def _split_lines(text_column: str = "text") -> Column:
    return F.split(null_to_empty(text_column), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_digest() -> Column:
    """Hash the host and line to 128 bits, making collisions negligible at a trillion lines."""
    parts = F.isnull("host.host"), F.col("host.host"), _trim_line(F.col("line"))
    hashes = [F.xxhash64(F.lit(salt), *parts).alias(salt) for salt in ("high", "low")]
    return F.struct(*hashes).alias("line")
