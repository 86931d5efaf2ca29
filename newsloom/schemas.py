"""Explicit schemas for the tables that jobs read and write. No job uses schema inference."""

from pyspark.sql.types import StructType

# A news item is extracted from an article page, published to the topic and stored.
ITEM_FIELDS = ("link", "category", "title", "author", "date_text", "article")
CONTENT_FIELDS = ITEM_FIELDS[1:]
ITEM_SCHEMA = (
    "link string, category string, title string, author string, date_text string, "
    "article array<string>"
)

DOCUMENT_SCHEMA = f"doc_id string, {ITEM_SCHEMA}"
DROPPED_ITEM_SCHEMA = "link string, missing array<string>"

FETCH_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, status int, html string"
)
START_URL_SCHEMA = "url string"
ROBOTS_FILE_SCHEMA = (
    "fetch_id bigint, host string, fetched_at timestamp, status int, body string"
)
URL_TO_FETCH_SCHEMA = "level string, url string"
FRONTIER_SCHEMA = (
    "level string, url string, n_listings bigint, n_attempts bigint, last_status int, "
    "last_attempt_at timestamp"
)

# A topic record. `origin` identifies its source document or fetch, if any.
POSITION_FIELDS = ("msg_partition", "msg_offset")
POSITION_SCHEMA = "msg_partition int, msg_offset bigint"
RECORD_SCHEMA = f"topic string, {POSITION_SCHEMA}, sent_at timestamp, msg_key string, msg_value string, origin string"
QUARANTINED_MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, reason string, msg_value string"

# The last two columns are optional: models saved by other tools contain only the first four.
TOPIC_MODEL_SCHEMA = (
    "model_id bigint, saved_at timestamp, idf array<double>, centres array<array<double>>, "
    "stop_words array<string>, keep_empty_tokens boolean"
)
CATEGORY_MODEL_SCHEMA = (
    "category string, n_docs bigint, idf array<double>, centres array<array<double>>"
)
WORD_VECTOR_SCHEMA = "word string, embedding array<float>"

STOP_WORD_SCHEMA = "word string"
WORD_QUERY_SCHEMA = "query_id bigint, word string"
TOKEN_PHRASE_SCHEMA = "phrase_id bigint not null, tokens array<string> not null"
SAVED_SEARCH_SCHEMA = "search_id bigint, phrase string"
PLAIN_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
PLAIN_PAGE_SCHEMA = "page_id bigint, url string, html string"


def wire_name(field: str) -> str:
    """Return an item field's name in JSON messages, store exports and MongoDB documents."""
    return "date" if field == "date_text" else field


def to_struct_type(schema: str | StructType) -> StructType:
    """Parse a DDL string into a `StructType`, or return an existing `StructType` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
