"""Document store maintenance: imports, dumps, replays, compaction and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.operators import corpus, messages, versions
from newsloom.session import materialise, repartition_small_scan
from newsloom.sources import exports
from newsloom.sources.stores import Store
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic

CORRUPT_LINE = "reason string, line string"
COMPACTED_DOCUMENT = f"{schemas.DOCUMENT_SCHEMA}, n_copies bigint, first_doc_id string"
MERGED_DOCUMENT = f"{schemas.DOCUMENT_SCHEMA}, action string"


def read_corpus(
    spark: SparkSession, source: Store, category: str | None, **read_options: str
) -> DataFrame:
    """Read a category's normalised texts as `(doc_id, article)`.

    `read_options` override the options configured on the source.
    """
    documents = corpus.filter_by_category(source.read(spark, **read_options), category)
    return corpus.normalise_articles(documents).select("doc_id", "article")


def dump_corpus(
    spark: SparkSession, source: Store, category: str | None, output_dir: str
) -> None:
    """Write one `(id,text)` line per document to UTF-8 text files in a new directory."""
    corpus.format_corpus_lines(read_corpus(spark, source, category)).write.text(
        output_dir
    )


def export_store(spark: SparkSession, source: Store, output_dir: str) -> None:
    """Export all documents as JSON Lines to a new directory."""
    exports.to_json_lines(repartition_small_scan(source.read(spark))).select(
        "line"
    ).write.text(output_dir)


def import_export(
    lines: DataFrame, store: Store, quarantine: Table, batch: str | None = None
) -> None:
    """Parse each exported `line` and append it to the store, quarantining corrupt lines.

    Passing a `batch` name makes the import idempotent, so an interrupted run is safe to retry.
    """
    is_corrupt = F.col("reason").isNotNull()
    parsed = exports.parse_json_lines(repartition_small_scan(lines)).withColumn(
        "line", F.when(is_corrupt, F.col("line"))
    )
    parsed = materialise(parsed)
    quarantine.append(parsed.filter(is_corrupt), batch)
    store.append(parsed.filter(~is_corrupt), batch)


def republish(
    spark: SparkSession, source: Store, topic: Topic, crawler_name: str
) -> None:
    """Publish all stored documents in the crawler's message format, with `doc_id` as the origin."""
    topic.publish(
        messages.encode(
            repartition_small_scan(source.read(spark)), crawler_name, origin="doc_id"
        )
    )


def quarantine_rejected(decoded: DataFrame, quarantine: Table) -> None:
    """Append rejected messages to the quarantine table, skipping those already present."""
    quarantine.append_new(messages.filter_rejected(decoded), schemas.POSITION_FIELDS)


def accept_messages(decoded: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine rejected messages and return the accepted ones."""
    raw_value = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    decoded = materialise(decoded.withColumn("msg_value", raw_value))
    quarantine_rejected(decoded, quarantine)
    return messages.filter_accepted(decoded).drop("msg_value")


def compact_store(spark: SparkSession, source: Store, path: str) -> Table:
    """Overwrite the table at `path` with the latest document for each article."""
    compacted = Table(path, COMPACTED_DOCUMENT)
    compacted.replace(versions.deduplicate_articles(source.read(spark)))
    return compacted


def merge_topic(
    spark: SparkSession, topic: Topic, path: str, quarantine: Table
) -> Table:
    """Upsert each link's latest complete message into the table at `path`, keyed by link.

    The table is replaced atomically, so an interrupted merge is safe to retry.
    """
    target = Table(path, MERGED_DOCUMENT).create(spark)
    validated = messages.validate_required_fields(
        messages.decode(repartition_small_scan(topic.read(spark)))
    )
    changes = versions.get_latest_messages(accept_messages(validated, quarantine))
    target.replace(versions.upsert_by_link(target.read(spark), changes))
    return target
