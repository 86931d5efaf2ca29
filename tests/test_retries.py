"""Test retries of tasks that fail partway through, as happens when an executor is lost."""

from dataclasses import replace

from pyspark import TaskContext
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.skip_gram import Word2VecSettings
from newsloom.jobs.crawl import StageSettings, run_crawl
from newsloom.operators import messages
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.topic_model import TrainingSet
from newsloom.operators.word2vec import train_word_vectors
from newsloom.plans.archive import Archive
from newsloom.session import materialise_with_metrics
from newsloom.sources.topics import FolderTopic
from tests.support import brute_force as slow
from tests.support.frames import assert_same_rows


def failing_once(rows):
    """Return the rows unchanged, but fail each task's first attempt after it emits its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return rows.mapInArrow(yield_then_fail_once, rows.schema)


def test_metrics_exclude_rows_from_failed_attempts(spark):
    df = failing_once(spark.range(50_000, numPartitions=2))
    materialised_df, n_rows = materialise_with_metrics(df, F.count("*"))
    assert n_rows == materialised_df.count() == 50_000


def test_crawl_writes_each_item_exactly_once(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    store = archive.output("store", schemas.DOCUMENT_SCHEMA)
    topic = FolderTopic(archive.output_path("topic"))
    stage_order = {"fail": 1, "store": 2, "publish": 3}
    crawl = replace(archive.crawl(), fetches=failing_once(archive.read("crawl_pages")))
    run_crawl(
        crawl,
        StageSettings(
            stage_order, store, archive.dropped, topic, {"fail": failing_once}
        ),
    )

    expected = list(filter(slow.is_complete, slow.ReferenceCrawl(odd_dir).items))
    for output_df in (store.read(spark), messages.decode(topic.read(spark))):
        assert_same_rows(output_df.select(*slow.ITEM_FIELDS), expected)
    assert store.read(spark).select("doc_id").distinct().count() == len(expected)


def test_training_is_deterministic_under_retries(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    articles_df = archive.read("news_docs")
    input_dfs = articles_df, failing_once(articles_df)
    assert_same_rows(*(train_word_vectors(df, Word2VecSettings()) for df in input_dfs))
    baseline, retried = (
        TrainingSet.of(df, archive.hashing, articles_df.count()) for df in input_dfs
    )
    assert baseline.fit(KMeansSettings(k=3)) == retried.fit(KMeansSettings(k=3))
