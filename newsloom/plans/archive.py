"""News archive tables and crawl settings for the source site."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.operators import corpus
from newsloom.operators.crawl import Crawl, CrawlSettings
from newsloom.operators.embeddings import WordModel
from newsloom.operators.hashing import Hashing
from newsloom.session import repartition_small_scan, new_work_path
from newsloom.sources.models import ModelStore
from newsloom.sources.tables import Table
from newsloom.sources.topics import FolderTopic
from newsloom.streaming.consumer import Consumer

SITE = CrawlSettings(
    base_url="http://archive.gazette.example",
    allowed_domain="gazette.example",
    crawler_name="gazette",
)
TRAINING_CATEGORY = "asia"
# Streams process a large backlog in micro-batches of this size and checkpoint after each one.
BATCH_LIMIT = {"maxBytesPerTrigger": str(64 * 2**30)}

TABLE_SCHEMAS = {
    "cluster_models": schemas.TOPIC_MODEL_SCHEMA,
    "crawl_pages": schemas.FETCH_SCHEMA,
    "documents": schemas.PLAIN_DOCUMENT_SCHEMA,
    "news_docs": schemas.DOCUMENT_SCHEMA,
    "news_messages": schemas.RECORD_SCHEMA,
    "pages": schemas.PLAIN_PAGE_SCHEMA,
    "robots_files": schemas.ROBOTS_FILE_SCHEMA,
    "saved_searches": schemas.SAVED_SEARCH_SCHEMA,
    "start_urls": schemas.START_URL_SCHEMA,
    "stop_words": schemas.STOP_WORD_SCHEMA,
    "token_phrases": schemas.TOKEN_PHRASE_SCHEMA,
    "word_queries": schemas.WORD_QUERY_SCHEMA,
    "word_vectors": schemas.WORD_VECTOR_SCHEMA,
}


@dataclass
class Archive:
    """Access to a directory of `NAME.parquet` input tables and the output paths for one run."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> Table:
        """Return the named input table with its declared schema."""
        return Table(
            f"{self.data_dir}/{name}.parquet", TABLE_SCHEMAS[name], options=BATCH_LIMIT
        )

    def read(self, name: str) -> DataFrame:
        """Read the named input table."""
        return self.table(name).read(self.spark)

    @property
    def store(self) -> Table:
        """The document store."""
        return self.table("news_docs")

    @property
    def topic(self) -> FolderTopic:
        """The news topic."""
        return FolderTopic(self.table("news_messages").path, options=BATCH_LIMIT)

    @property
    def models(self) -> ModelStore:
        """The saved topic models."""
        return ModelStore(self.table("cluster_models").path, self.stop_words)

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """The stop words, collected to the driver."""
        return corpus.collect_stop_words(self.read("stop_words"))

    @property
    def hashing(self) -> Hashing:
        """The default vectoriser, which uses 20 hash buckets and counts empty tokens."""
        return Hashing(self.stop_words)

    def articles(self) -> DataFrame:
        """Read the stored documents, partitioned to use all cores for text processing."""
        return repartition_small_scan(self.read("news_docs"))

    def records(self) -> DataFrame:
        """Read the topic's records, partitioned to use all cores for decoding."""
        return repartition_small_scan(self.topic.read(self.spark))

    def crawl(self) -> Crawl:
        """Build a crawl that traverses the fetch log from the start URLs."""
        return Crawl(self.read("crawl_pages"), self.read("start_urls"), SITE)

    def word_model(self) -> WordModel:
        """Load the saved word vectors."""
        return WordModel(self.read("word_vectors"))

    def output_path(self, name: str) -> str:
        """Return the path of a named output for this run."""
        return f"{self._output_folder}/{name}"

    def output(self, name: str, schema: str) -> Table:
        """Return a named output table for this run."""
        return Table(self.output_path(name), schema)

    @property
    def quarantine(self) -> Table:
        """This run's quarantine table for invalid messages."""
        return self.output("quarantine", schemas.QUARANTINED_MESSAGE_SCHEMA)

    @property
    def dropped(self) -> Table:
        """This run's table of items dropped as incomplete."""
        return self.output("dropped", schemas.DROPPED_ITEM_SCHEMA)

    @property
    def consumer(self) -> Consumer:
        """A consumer that reads its source from the beginning and stops once it has caught up."""
        return Consumer(self.output_path("positions"), until_drained=True)

    @cached_property
    def _output_folder(self) -> str:
        return new_work_path(self.spark, "run")
