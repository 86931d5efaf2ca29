"""Tests for streaming jobs under incremental input, restarts and micro-batch replays."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pytest

from newsloom import schemas
from newsloom.jobs.clusters import retrain_topic_model, train_topic_model
from newsloom.plans import store_sql, streams, streams_sql
from newsloom.plans.archive import Archive
from newsloom.session import create_dataframe
from newsloom.sources.models import ModelStore
from newsloom.sources.tables import Table
from newsloom.sources.topics import FolderTopic
from newsloom.streaming import (
    chains,
    delivery,
    ingest,
    moving_centres,
    scoring,
    statistics,
)
from newsloom.streaming.consumer import ROCKSDB_STATE_CONFIG, Consumer
from tests.support import brute_force as slow
from tests.support.checks import (
    assert_model_rollover,
    reference_daily_centres,
    compute_features,
    load_messages,
    load_models,
)
from tests.support.frames import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
)
from tests.support.odd_archive import make_message

POSITION_COLUMNS = "msg_partition", "msg_offset"


class StreamHarness:
    """Publishes archive records to a test topic and runs streaming jobs that consume it."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.archive = Archive(spark, data_dir)
        self.folder = folder
        self.topic = FolderTopic(str(folder / "topic"))
        self.topic.log.create(spark)
        self.consumer = Consumer(str(folder / "positions"), until_drained=True)
        self.records = read_table_rows(data_dir, "news_messages")

    def send(self, records):
        columns = schemas.to_struct_type(schemas.RECORD_SCHEMA).names
        rows = [[record.get(name) for name in columns] for record in records]
        self.topic.log.append(create_dataframe(self.spark, rows, schemas.RECORD_SCHEMA))

    def run(self, start_query, order="msg_offset", cuts=(50,)):
        """Restart the query for each chunk of records, then replay the last micro-batch."""
        records = sorted(self.records, key=lambda record: record[order])
        for start, end in zip((0, *cuts), (*cuts, None)):
            self.send(records[start:end])
            start_query(self.consumer).awaitTermination()
        delete_last_commit(self.consumer)
        replay_query = start_query(self.consumer)
        replay_query.awaitTermination()
        assert replay_query.lastProgress.batchId == len(cuts)

    def table(self, name, schema):
        return Table(str(self.folder / name), schema)

    def expected(self, sql):
        return run_duckdb_sql(self.archive.data_dir, sql)


def delete_last_commit(consumer):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(consumer.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return StreamHarness(spark, odd_dir, tmp_path)


def test_delivers_records_exactly_once_and_prints_preview(spark, feed, capsys):
    sink = feed.table("records", delivery.DELIVERED_RECORD)
    feed.run(partial(delivery.deliver_records, spark, feed.topic, sink))
    delivered_df = sink.read(spark).drop("sent_at")
    assert_same_rows(delivered_df, feed.expected(streams_sql.STREAM_MESSAGE_PAIRS))
    assert "only showing top 10 rows" in capsys.readouterr().out


def test_batch_preview_returns_ten_latest_records(spark, data_dir):
    records = [
        row
        for row in read_table_rows(data_dir, "news_messages")
        if row["topic"] == "news"
    ]
    latest = sorted(
        records, key=lambda row: [row[name] for name in ("sent_at", *POSITION_COLUMNS)]
    )[-10:]
    columns = *POSITION_COLUMNS, "sent_at", "msg_key", "msg_value"
    expected = [
        dict(row, batch_no=0, n_records=len(records))
        for row in select_columns(latest, *columns)
    ]
    assert_same_rows(streams.stream_batch_preview(spark, data_dir), expected)


@pytest.mark.parametrize("n_backlog", [0, 30])
def test_consumer_starting_from_latest_skips_only_backlog(spark, feed, n_backlog):
    sink = feed.table("records", delivery.DELIVERED_RECORD)
    records = feed.records[:90]
    consumer = replace(feed.consumer, from_latest=True)
    if n_backlog:
        feed.send(records[:n_backlog])
    live_consumer = replace(consumer, until_drained=False, interval="100 milliseconds")
    query = delivery.deliver_records(spark, feed.topic, sink, live_consumer)
    try:
        feed.send(records[n_backlog:60])
        query.processAllAvailable()
    finally:
        query.stop()
    feed.send(records[60:])
    delivery.deliver_records(spark, feed.topic, sink, consumer).awaitTermination()
    assert_same_rows(
        sink.read(spark).select(*POSITION_COLUMNS),
        select_columns(records[n_backlog:], *POSITION_COLUMNS),
    )


def test_tracks_progress_across_restarts_and_offset_ranges(spark, feed, monkeypatch):
    monkeypatch.setattr(delivery, "OFFSETS_PER_STRETCH", 20)
    progress_table = delivery.progress_table(str(feed.folder / "progress"))
    feed.run(partial(delivery.track_progress, spark, feed.topic, progress_table))

    accepted_positions = {
        (m["msg_partition"], m["msg_offset"])
        for m in load_messages(feed.archive.data_dir)
    }
    news_records = [record for record in feed.records if record["topic"] == "news"]
    news_records.sort(key=lambda record: [record[name] for name in POSITION_COLUMNS])
    expected = []
    for partition, records in groupby(
        news_records, lambda record: record["msg_partition"]
    ):
        offsets, timestamps = zip(
            *((record["msg_offset"], record["sent_at"]) for record in records)
        )
        n_accepted = sum(
            (partition, offset) in accepted_positions for offset in offsets
        )
        late_flags = [
            max(timestamps[: i + 1]) - ts > timedelta(hours=1)
            for i, ts in enumerate(timestamps)
        ]
        counts = dict(
            n_records=len(timestamps),
            n_accepted=n_accepted,
            n_rejected=len(timestamps) - n_accepted,
        )
        latest = dict(last_offset=offsets[-1], last_sent_at=max(timestamps))
        expected.append(
            dict(msg_partition=partition, **counts, n_late=sum(late_flags), **latest)
        )
    assert_same_rows(progress_table.read(spark), expected)


def test_stores_or_quarantines_each_message_exactly_once(spark, feed):
    store = feed.table("store", f"{schemas.POSITION_SCHEMA}, {schemas.DOCUMENT_SCHEMA}")
    quarantine = feed.archive.quarantine
    feed.run(partial(ingest.store_messages, spark, feed.topic, store, quarantine))
    documents_df = store.read(spark)
    assert_same_rows(
        documents_df.drop("doc_id"), feed.expected(streams_sql.COMPLETE_MESSAGES)
    )
    assert (
        documents_df.select("doc_id").dropna().distinct().count()
        == documents_df.count()
    )
    assert_same_rows(
        quarantine.read(spark), feed.expected(store_sql.QUARANTINE_MESSAGES)
    )


def test_stream_messages_to_store(spark, sample_dir):
    stored_df = streams.stream_messages_to_store(spark, sample_dir).drop("doc_id")
    assert_same_rows(
        stored_df, run_duckdb_sql(sample_dir, streams_sql.COMPLETE_MESSAGES)
    )


def test_upsert_keeps_latest_versions_after_replay_and_compaction(spark, feed):
    latest_table = replace(
        ingest.latest_versions_table(str(feed.folder / "latest")), min_batches=2
    )
    feed.run(
        partial(ingest.upsert_latest, spark, feed.topic, latest_table), cuts=(40, 80)
    )
    assert (feed.folder / ".latest.replaced").exists()
    expected = feed.expected(streams_sql.STREAM_UPSERT_LATEST)
    assert_same_rows(latest_table.read(spark).drop(*POSITION_COLUMNS), expected)


def test_publish_fetches_drops_late_duplicates(spark, feed):
    fetch_log = feed.table("fetches", schemas.FETCH_SCHEMA)
    fetches_df = feed.archive.read("crawl_pages")
    for batch_df in (fetches_df.filter("fetch_id % 2 = 0"), fetches_df):
        fetch_log.append(batch_df)
        ingest.publish_fetches(
            spark, fetch_log, feed.topic, "crawler", feed.consumer
        ).awaitTermination()
    delete_last_commit(feed.consumer)
    replay_query = ingest.publish_fetches(
        spark, fetch_log, feed.topic, "crawler", feed.consumer
    )
    replay_query.awaitTermination()

    valid_fetches = slow.ReferenceCrawl(feed.archive.data_dir).good
    article_fetches = [
        f
        for f in valid_fetches
        if slow.is_article(slow.extract_item(f["url"], slow.ParsedPage(f["html"])))
    ]
    published_ids = [int(record.origin) for record in feed.topic.read(spark).collect()]
    assert sorted(published_ids) == sorted(
        fetch["fetch_id"] for fetch in article_fetches
    )
    assert list(Path(feed.consumer.checkpoint).glob("state/0/*/*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)


def test_scores_articles_exactly_once_and_quarantines_malformed_messages(spark, feed):
    sink = feed.table("scores", scoring.SCORED_MESSAGE)
    quarantine = feed.archive.quarantine
    models = feed.archive.models
    feed.run(partial(scoring.score_topic, spark, feed.topic, models, sink, quarantine))
    assert_same_rows(sink.read(spark), feed.expected(streams_sql.STREAM_SCORE_ARTICLES))
    invalid_rows = feed.expected(store_sql.QUARANTINE_MESSAGES)
    malformed_rows = [
        row for row in invalid_rows if not row["reason"].startswith("missing")
    ]
    assert_same_rows(quarantine.read(spark), malformed_rows)


def test_restart_resumes_scoring_without_retraining(spark, feed):
    def train(models):
        training_runs.append(
            train_topic_model(spark, feed.archive.store, "asia", models, vectoriser)
        )
        return training_runs[-1]

    training_runs = []
    vectoriser = feed.archive.hashing
    models = ModelStore(str(feed.folder / "model"))
    sink = feed.table("scores", schemas.POSITION_SCHEMA)
    sinks = sink, feed.archive.quarantine
    feed.run(
        partial(scoring.train_then_score, spark, train, feed.topic, models, *sinks)
    )
    assert len(training_runs) == 1
    assert_same_rows(
        sink.read(spark),
        select_columns(load_messages(feed.archive.data_dir), *POSITION_COLUMNS),
    )


def test_running_stream_picks_up_retrained_model(spark, feed):
    def send_and_process(offset, sent_at):
        value = make_message("link", "asia", "Title", "By A", "May 1, 2015", ["river"])
        position = dict(topic="news", msg_partition=0, msg_offset=offset)
        feed.send([dict(position, sent_at=sent_at, msg_value=value)])
        query.processAllAvailable()

    models = ModelStore(str(feed.folder / "models"), keep_earlier=True)
    store = feed.archive.store
    sink = feed.table("scores", scoring.SCORED_IN_FORCE)
    quarantine = feed.archive.quarantine
    live_consumer = replace(
        feed.consumer, until_drained=False, interval="100 milliseconds"
    )
    before_training = datetime.now(UTC)
    train_topic_model(spark, store, "asia", models, feed.archive.hashing)
    query = scoring.score_with_model_in_force(
        spark, feed.topic, models, sink, quarantine, live_consumer
    )
    try:
        before_retraining = datetime.now(UTC)
        send_and_process(0, before_retraining)
        retrain_topic_model(
            spark, store, feed.topic, "asia", models, feed.archive.hashing
        )
        for offset, sent_at in enumerate(
            [datetime.now(UTC), before_retraining, before_training], 1
        ):
            send_and_process(offset, sent_at)
    finally:
        query.stop()
    scored_rows = sink.read(spark).orderBy("msg_offset").collect()
    assert [row.model_id for row in scored_rows] == [1, 2, 1, None]


def test_scores_batch_exceeding_models_per_plan_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scoring, "MODELS_PER_PLAN", 1)
    expected = run_duckdb_sql(odd_dir, streams_sql.STREAM_SCORE_MODEL_IN_FORCE)
    assert_same_rows(streams.stream_score_model_in_force(spark, odd_dir), expected)


def test_rollover_fits_each_model_once_across_restarts(spark, feed):
    cutoff = datetime(2016, 1, 11, tzinfo=UTC)
    models = ModelStore(str(feed.folder / "models"))
    archive = feed.archive
    sink = feed.table("scores", scoring.EXPLAINED_IN_FORCE)
    job = chains.ModelRollover(
        archive.store, feed.topic, models.path, cutoff, "asia", archive.hashing
    )
    feed.run(partial(job.start, spark, sink, archive.quarantine), cuts=(30, 100))
    assert len(models.load_newest(spark, 5)) == 2
    assert_model_rollover(
        archive.data_dir, collect_rows(sink.read(spark)), "model_id", cutoff
    )


def test_crawl_and_score_is_idempotent_across_restarts(spark, feed):
    archive = feed.archive
    sink = feed.table("scores", scoring.SCORED_ITEM)
    job_args = feed.topic, archive.models, sink, archive.quarantine, feed.consumer
    for _ in range(2):
        chains.crawl_and_score(archive.crawl(), *job_args).awaitTermination()
        delete_last_commit(feed.consumer)

    items = slow.ReferenceCrawl(archive.data_dir).items
    model = load_models(archive.data_dir)[-1]
    distances = slow.squared_distances(
        compute_features(archive.data_dir, items, model["idf"]), model["centres"]
    )
    expected = [
        dict(
            row,
            prediction=int(row_distances.argmin()),
            distance=float(row_distances.min()),
        )
        | dict(
            doc_id=sha256(row["link"].encode()).hexdigest(), model_id=model["model_id"]
        )
        for row, row_distances in zip(
            select_columns(items, "link", "category", "title"), distances
        )
    ]
    assert_same_rows(sink.read(spark), expected)


def test_hourly_counts_include_late_messages_without_double_counting(spark, feed):
    counts_table = statistics.hourly_counts_table(str(feed.folder / "counts"))
    feed.run(
        partial(
            statistics.count_clusters,
            spark,
            feed.topic,
            feed.archive.models,
            counts_table,
        )
    )
    assert_same_rows(
        counts_table.read(spark), feed.expected(streams_sql.STREAM_CLUSTER_COUNTS)
    )


def test_document_frequencies_do_not_double_count_messages(spark, feed):
    table = statistics.frequencies_table(str(feed.folder / "df"))
    stop_words = feed.archive.stop_words
    feed.run(partial(statistics.count_terms, spark, feed.topic, stop_words, table))
    expected = feed.expected(streams_sql.STREAM_TERM_IDF)
    assert_same_rows(statistics.compute_current_idf(spark, table), expected)


def test_emits_search_alerts_exactly_once(spark, feed):
    sink = feed.table("alerts", scoring.ALERT)
    inputs = feed.archive.read("saved_searches"), feed.archive.word_model()
    feed.run(partial(scoring.alert_on_searches, spark, feed.topic, *inputs, sink))
    assert_same_rows(sink.read(spark), feed.expected(streams_sql.STREAM_SEARCH_ALERTS))


def test_daily_centres_match_reference_across_restarts(spark, feed):
    centres_table = moving_centres.daily_centres_table(str(feed.folder / "centres"))
    start_query = partial(
        moving_centres.follow_topic,
        spark,
        feed.topic,
        feed.archive.models,
        centres_table,
    )
    feed.run(start_query, order="sent_at", cuts=(50, 52))
    assert_same_rows(
        centres_table.read(spark), reference_daily_centres(feed.archive.data_dir)
    )
