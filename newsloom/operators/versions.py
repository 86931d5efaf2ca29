"""Article versioning: deduplicate, upsert and reconcile documents and messages by link.

Each side of a join is first reduced to one row per link, so a link that is stored or sent very
often does not become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import has_text, matching_condition_names
from newsloom.functions.ids import link_id
from newsloom.operators.messages import MESSAGE_ORDER
from newsloom.operators.ranking import get_latest_per_key
from newsloom.schemas import CONTENT_FIELDS, ITEM_FIELDS


def article_key() -> Column:
    """Return the key shared by an article's versions: its link, falling back to the document id."""
    link_key = F.concat(F.lit("link "), "link")
    id_key = F.concat(F.lit("id "), "doc_id")
    return F.when(has_text("link"), link_key).otherwise(id_key)


def deduplicate_articles(documents: DataFrame) -> DataFrame:
    """Return the latest document for each article, with its `n_copies` and `first_doc_id`."""
    latest = get_latest_per_key(
        documents.withColumn("article_key", article_key()),
        ["article_key"],
        ["doc_id"],
        F.count("*").alias("n_copies"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return latest.select(*documents.columns, "n_copies", "first_doc_id")


def get_latest_documents(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the document with the highest id per link, dropping documents without a link."""
    return get_latest_per_key(
        documents.filter(has_text("link")), ["link"], ["doc_id"], *extra_aggs
    )


def get_latest_messages(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest decoded message per link, dropping messages without a link."""
    with_link = messages.filter(has_text("link")).select(*ITEM_FIELDS, *MESSAGE_ORDER)
    return get_latest_per_key(with_link, ["link"], MESSAGE_ORDER, *extra_aggs)


def get_stored_links(documents: DataFrame) -> DataFrame:
    """Return the distinct links in the store."""
    return documents.select("link").filter(has_text("link")).distinct()


def find_new_documents(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return items not yet stored, with link-derived ids. `items` must have unique links."""
    new_items = items.join(get_stored_links(documents), "link", "anti")
    return new_items.select(link_id().alias("doc_id"), *ITEM_FIELDS)


def upsert_by_link(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `target`, both with one row per link, and record each row's `action`.

    Updated documents keep their ids; inserted ones get a link-derived id. Nothing is deleted.
    """
    old, new = F.col("old"), F.col("new")
    joined = target.select("link", "doc_id", _content_struct().alias("old")).join(
        changes.select("link", _content_struct().alias("new")), "link", "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns(
        {
            "doc_id": F.coalesce("doc_id", link_id()),
            "content": F.coalesce(new, old),
            "action": action,
        }
    )
    return merged.select("link", "doc_id", "content.*", "action")


def reconcile(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each link's records in the store and the topic, and compare their latest versions.

    Versions are compared by SHA-256, so digests are shuffled instead of article text.
    """
    digest = _hash_fields(*CONTENT_FIELDS)

    def get_latest_digests(
        df: DataFrame, order_by: tuple[str, ...], name: str
    ) -> DataFrame:
        versions = df.filter(has_text("link")).select(
            "link", digest.alias(name), *order_by
        )
        return get_latest_per_key(
            versions, ["link"], order_by, F.count("*").alias(f"n_{name}")
        )

    stored_digest = F.col("stored")
    sent_digest = F.col("sent")
    state = (
        F.when(sent_digest.isNull(), "store_only")
        .when(stored_digest.isNull(), "topic_only")
        .when(stored_digest == sent_digest, "same")
        .otherwise("different")
    )
    joined = get_latest_digests(documents, ("doc_id",), "stored").join(
        get_latest_digests(messages, MESSAGE_ORDER, "sent"), "link", "full"
    )
    return joined.select("link", "n_stored", "n_sent", state.alias("state")).fillna(0)


def find_revised_articles(documents: DataFrame) -> DataFrame:
    """Return links with multiple stored versions, listing the fields that differ in `changed`."""
    digests = [_hash_fields(name).alias(name) for name in CONTENT_FIELDS]
    versions = documents.filter(has_text("link")).groupBy("link", *digests).count()
    changed_fields = matching_condition_names(
        {name: F.min(name) != F.max(name) for name in CONTENT_FIELDS}
    )
    link_stats = versions.groupBy("link").agg(
        F.sum("count").alias("n_copies"),
        F.count("*").alias("n_versions"),
        changed_fields.alias("changed"),
    )
    return link_stats.filter(F.col("n_versions") > 1)


def _content_struct() -> Column:
    return F.struct(*CONTENT_FIELDS)


def _hash_fields(*fields: str) -> Column:
    """Return the SHA-256 of the fields as JSON, distinguishing null, empty and missing entries."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    )
