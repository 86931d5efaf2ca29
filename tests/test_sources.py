"""Test tables, saved models, exports and connectors. Documents and addresses are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.jobs import store as jobs
from newsloom.operators.hashing import Hashing
from newsloom.operators.topic_model import TopicModel
from newsloom.plans.archive import Archive
from newsloom.session import create_dataframe, materialise, get_checkpoint_dir
from newsloom.sources import category_copy, exports, files
from newsloom.sources.category_copy import CategoryPartitionedStore
from newsloom.sources.models import ModelStore
from newsloom.sources.stores import MongoCollection
from newsloom.sources.tables import Table
from newsloom.sources.topics import FolderTopic, KafkaTopic
from tests.support import connectors
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)
from tests.support.odd_archive import START

MODEL = TopicModel(
    Hashing(("the",), 2, keep_empty_tokens=False), [0.5, 2.0], [[0.0, 1.0]]
)


def read_sorted_ids(spark, table):
    return sorted(row.id for row in table.read(spark).collect())


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = Table(str(tmp_path / "table"), "id bigint").create(spark)
    assert read_sorted_ids(spark, table) == []
    for batch in ("first", "first", None, None):
        table.append(spark.range(1), batch)
    assert read_sorted_ids(spark, table) == [0, 0, 0]
    assert table.read_batch(spark, "first").count() == 1


def test_replace_can_overwrite_its_source_table(spark, tmp_path):
    table = Table(str(tmp_path), "id bigint", format="json")
    table.append(spark.range(2))
    table.replace(table.read(spark).withColumn("id", F.col("id") + 10))
    table.append(spark.range(1))
    assert read_sorted_ids(spark, table) == [0, 10, 11]


def test_external_readers_see_exactly_the_current_rows(spark, tmp_path):
    table = Table(str(tmp_path / "table"), "id bigint")
    for start_id in (0, 10, 20):
        table.replace(spark.range(start_id, start_id + 2))
    table.append(spark.range(1), "named")
    assert sorted(row.id for row in spark.read.parquet(table.path).collect()) == [
        0,
        20,
        21,
    ]


def test_append_preserves_table_partitioning(spark, tmp_path):
    def make_df(*ids):
        values = [(i, f"a/b={i % 2}", i % 3) for i in ids]
        return create_dataframe(spark, values, table.schema)

    table = Table(str(tmp_path / "table"), "id bigint, category string, part int")
    make_df(0, 1).write.partitionBy("category", "part").parquet(table.path)
    table.append(make_df(2, 3, 6), "named")
    for actual_df in (table.read(spark), spark.read.parquet(table.path)):
        assert_same_rows(actual_df, make_df(0, 1, 2, 3, 6))
    assert_same_rows(table.read_batch(spark, "named"), make_df(2, 3, 6))


@pytest.mark.parametrize("n_moves", [0, 1, 2])
def test_write_interrupted_between_file_moves_is_recoverable(
    spark, tmp_path, monkeypatch, n_moves
):
    def run_interrupted(write):
        def move(*args):
            next(remaining_moves)
            original_move(*args)

        remaining_moves = iter(range(n_moves))
        original_move = files.move
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(files, "move", move)
            write()

    table = Table(str(tmp_path / "table"), "id bigint")
    run_interrupted(lambda: table.append(spark.range(4), "named"))
    table.append(spark.range(4), "named")
    assert read_sorted_ids(spark, table) == [0, 1, 2, 3]
    run_interrupted(lambda: table.replace(spark.range(7, 8)))
    assert read_sorted_ids(spark, table.create(spark)) == (
        [7] if n_moves else [0, 1, 2, 3]
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(str(tmp_path), "id bigint")
    table.append(spark.range(2))
    failing_col = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(F.col("id"))
    with pytest.raises(PySparkException):
        write(table, spark.range(8).select(failing_col.alias("id")))
    assert read_sorted_ids(spark, table) == [0, 1]


def test_caller_read_options_override_source_options(spark, tmp_path):
    # Synthetic two-file export: each set of options selects a different file.
    for name in ("old", "new"):
        (tmp_path / f"{name}.json").write_text(
            f'{{"doc_id": "{name}", "category": "asia"}}'
        )
    source = Table(
        str(tmp_path), schemas.DOCUMENT_SCHEMA, "json", {"pathGlobFilter": "old.*"}
    )
    assert jobs.read_corpus(spark, source, "asia").collect() == [("old", "")]
    overridden_df = jobs.read_corpus(spark, source, "asia", pathGlobFilter="new.*")
    assert overridden_df.collect() == [("new", "")]


def test_materialise_checkpoints_to_shared_directory(spark):
    lineage = materialise(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_model_save_load_round_trip(spark, tmp_path):
    models = ModelStore(str(tmp_path), stop_words=["not", "used"])
    with pytest.raises(LookupError):
        models.load(spark)
    models.save(spark, replace(MODEL, idf=[1.0, 1.0]))
    replace(models, keep_earlier=True).save(spark, MODEL)
    assert [model.model_id for model in models.load_newest(spark, 5)] == [2, 1]
    assert models.load(spark) == MODEL
    models.save(spark, MODEL)
    assert [model.model_id for model in models.load_newest(spark, 5)] == [3]


def test_model_validity_intervals_cover_time_range_across_pages(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("newsloom.sources.models.MODELS_PER_PAGE", 1)
    start_us = int(START.timestamp()) * 10**6
    hour_us = 3_600 * 10**6
    models = Archive(spark, odd_dir).models

    def get_intervals(first_hour, last_hour):
        intervals = models.in_force(
            spark, start_us + first_hour * hour_us, start_us + last_hour * hour_us
        )
        return [
            (m and m.model_id, (a - start_us) // hour_us, (b - start_us) // hour_us)
            for m, a, b in intervals
        ]

    assert get_intervals(0, 300) == [
        (5, 200, 300),
        (9, 100, 199),
        (7, 20, 99),
        (None, 0, 19),
    ]
    assert get_intervals(50, 100) == [(9, 100, 100), (7, 50, 99)]


def test_failed_save_keeps_previous_model_active(spark, tmp_path, monkeypatch):
    models = ModelStore(str(tmp_path))
    original_writer = Table._writer
    models.save(spark, MODEL)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        failing_filter = F.raise_error("lost").isNull()
        patch.setattr(
            Table,
            "_writer",
            lambda table, df: original_writer(table, df.filter(failing_filter)),
        )
        models.save(spark, replace(MODEL, idf=[9.0, 9.0]))
    assert models.load(spark) == MODEL


def test_import_restores_full_export_and_quarantines_corrupt_lines(
    spark, odd_dir, tmp_path
):
    export_dir = tmp_path / "export"
    jobs.export_store(spark, Archive(spark, odd_dir).store, str(export_dir))
    # Inject two corrupt lines: one truncated and one without an ID.
    corrupt_lines = {
        '{"_id": {"$oid": "1"}, "link": "x"': "not_object",
        '{"link": "x"}': "missing_id",
    }
    (export_dir / "damaged.txt").write_text("\n".join(corrupt_lines))

    store = Table(str(tmp_path / "store"), schemas.DOCUMENT_SCHEMA)
    quarantine = Table(str(tmp_path / "quarantine"), jobs.CORRUPT_LINE)
    for _ in range(2):
        jobs.import_export(
            exports.read_lines(spark, str(export_dir)), store, quarantine, "january"
        )
    assert_same_rows(store.read(spark), read_table_rows(odd_dir, "news_docs"))
    assert sorted(quarantine.read(spark).select("line", "reason").collect()) == [
        *corrupt_lines.items()
    ]


def test_dump_corpus_does_not_overwrite_existing_directory(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.dump_corpus(spark, Archive(spark, odd_dir).store, None, str(tmp_path))


def test_single_category_read_uses_partition_pruning(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(category_copy, "MAX_OWN_FOLDERS", 20)
    store = CategoryPartitionedStore(str(tmp_path))
    documents = read_table_rows(odd_dir, "news_docs")
    for _ in range(2):
        store.replace(Archive(spark, odd_dir).read("news_docs"))
    expected = [{**row, "category": row["category"] or None} for row in documents]
    assert_same_rows(store.read(spark), expected)
    for category in ("asia", "Asia", "07", "x.html?from="):
        category_df = store.read(spark, category)
        assert_same_rows(
            category_df, [row for row in documents if row["category"] == category]
        )
        assert "PartitionFilters: [folder" in get_executed_plan(category_df)


def test_folder_topic_offsets_increase_across_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for values in (["a", "b"], ["c"]):
        topic.publish(
            create_dataframe(
                spark, zip(values, values), "msg_value string, origin string"
            )
        )
    records = topic.read(spark).orderBy("msg_offset").collect()
    assert [record.msg_value for record in records] == ["a", "b", "c"]
    assert len({record.msg_offset for record in records}) == 3
    assert replace(topic, name="News").read(spark).isEmpty()


def test_kafka_records_and_options(spark, tmp_path):
    spark.dataSource.register(connectors.Broker)
    topic = KafkaTopic(
        "broker.example:9092", "news", {"calls": str(tmp_path)}, format="Broker"
    )
    metadata = dict(topic="news", sent_at=connectors.SENT_AT)
    expected = [
        dict(
            metadata,
            msg_partition=3,
            msg_offset=2**33,
            msg_key=None,
            msg_value="é",
            origin="doc-1",
        ),
        dict(
            metadata,
            msg_partition=0,
            msg_offset=0,
            msg_key="key",
            msg_value=None,
            origin=None,
        ),
    ]
    assert_same_rows(topic.read(spark), expected)
    topic.publish(
        create_dataframe(spark, [("{}", "7")], "msg_value string, origin string")
    )

    read_call, write_call = sorted(connectors.read_recorded_calls(tmp_path), key=len)
    assert write_call["rows"] == [
        {"value": "{}", "headers": [{"key": "origin", "value": "7"}]}
    ]
    assert write_call["options"]["topic"] == read_call["options"]["subscribe"] == "news"
    assert read_call["options"]["kafka.bootstrap.servers"] == "broker.example:9092"


def test_mongodb_documents_and_options(spark, tmp_path):
    spark.dataSource.register(connectors.Database)
    options = {"calls": str(tmp_path)}
    store = MongoCollection(
        "mongodb://db.example/", "paper", "copy", options, format="Database"
    )
    corpus_df = jobs.read_corpus(spark, store, "asia", collection="news")
    assert collect_rows(corpus_df) == [{"doc_id": "5685c189", "article": "a  bc"}]
    store.append(
        create_dataframe(
            spark, [("1", "l", "c", "t", "a", "d", ["p"])], schemas.DOCUMENT_SCHEMA
        )
    )

    read_call, write_call = sorted(connectors.read_recorded_calls(tmp_path), key=len)
    assert (read_call["options"]["database"], read_call["options"]["collection"]) == (
        "paper",
        "news",
    )
    assert (
        read_call["options"]["connection.uri"]
        == f"{store.uri}?readPreference=secondaryPreferred"
    )
    assert write_call["options"]["collection"] == "copy"
    assert write_call["rows"] == [
        dict(
            _id="1",
            link="l",
            category="c",
            title="t",
            author="a",
            date="d",
            article=["p"],
        )
    ]
