"""End-to-end CLI tests, from fetched pages to stream scoring. All URIs are fictitious."""

import pytest
from pyspark.ml import PipelineModel

from newsloom import schemas
from newsloom.cli import main, store_at, topic_at
from newsloom.sources.models import ModelStore
from newsloom.sources.stores import MongoCollection
from newsloom.sources.tables import Table
from newsloom.sources.topics import FolderTopic, KafkaTopic
from newsloom.streaming import delivery, scoring
from tests.support import brute_force as slow
from tests.support.frames import assert_same_rows, collect_rows, read_table_rows
from tests.support.odd_archive import ARCHIVE_URL


def run(command):
    main(command.split())


def test_parses_store_and_topic_uris():
    assert store_at("s3a://bucket/news") == Table(
        "s3a://bucket/news", schemas.DOCUMENT_SCHEMA
    )
    assert store_at(
        "mongodb://db.example:1/paper.copy?readPreference=nearest"
    ) == MongoCollection(
        "mongodb://db.example:1/?readPreference=nearest", "paper", "copy"
    )
    assert topic_at("kafka://a.example:1,b.example:2/wire") == KafkaTopic(
        "a.example:1,b.example:2", "wire"
    )
    assert topic_at("/log") == FolderTopic("/log", "news")
    assert topic_at("/log#trial") == FolderTopic("/log", "trial")


def test_crawl_to_stream_scoring_end_to_end(spark, odd_dir, tmp_path):
    def count_rows(table_name, schema):
        return Table(f"{tmp_path}/{table_name}", schema).read(spark).count()

    items = slow.ReferenceCrawl(odd_dir).items
    out = tmp_path
    crawl_command = (
        f"crawl --pages {odd_dir}/crawl_pages.parquet --start-urls {odd_dir}/start_urls.parquet "
        f"--base-url {ARCHIVE_URL} --domain gazette.example --crawler-name gazette"
    )
    with pytest.raises(ValueError, match="--store, --topic or both"):
        run(crawl_command)
    run(f"{crawl_command} --topic {out}/topic")

    stream_args = f"--topic {out}/topic --until-drained --checkpoint {out}/positions"
    run(f"watch {stream_args}-1 --out {out}/records")
    run(
        f"store-stream {stream_args}-2 --store {out}/store --quarantine {out}/incomplete"
    )
    run(f"train --store {out}/store --category asia --k 3 --model {out}/model")
    run(f"score --store {out}/store --model {out}/model --out {out}/stored-scores")
    run(
        f"score-stream {stream_args}-3 --model {out}/model --out {out}/scores --quarantine {out}/broken"
    )
    assert count_rows("records", delivery.DELIVERED_RECORD) == len(items)
    assert count_rows("stored-scores", "doc_id string") == sum(
        map(slow.is_complete, items)
    )
    assert count_rows("scores", scoring.SCORED_MESSAGE) == len(items)


def test_store_maintenance_commands(spark, odd_dir, tmp_path):
    def read_documents(table_name):
        return collect_rows(
            Table(f"{tmp_path}/{table_name}", schemas.DOCUMENT_SCHEMA).read(spark)
        )

    documents = read_table_rows(odd_dir, "news_docs")
    out = tmp_path
    run(f"export --store {odd_dir}/news_docs.parquet --folder {out}/export")
    run(
        f"import --folder {out}/export --store {out}/store --quarantine {out}/damaged --batch one"
    )
    assert_same_rows(read_documents("store"), documents)
    run(f"dump --store {out}/store --folder {out}/dump")
    assert spark.read.text(f"{out}/dump").count() == len(documents)
    run(f"compact --store {out}/store --out {out}/newest")
    assert len(read_documents("newest")) == len(
        {row["link"] or row["doc_id"] for row in documents}
    )

    run(f"republish --store {out}/store --topic {out}/topic --crawler-name gazette")
    run(f"merge --topic {out}/topic --out {out}/merged --quarantine {out}/incomplete")
    expected_links = {row["link"] for row in documents if slow.is_complete(row)}
    assert sorted(row["link"] for row in read_documents("merged")) == sorted(
        expected_links
    )
    run(f"train --store {out}/merged --topic {out}/topic --k 2 --model {out}/model")
    assert len(ModelStore(f"{out}/model").load(spark).centres) == 2
    run(f"refine --store {out}/merged --model {out}/model --keep-earlier")
    assert len(ModelStore(f"{out}/model").load_newest(spark, 5)) == 2


def test_retrained_pipeline_loads_with_standard_mllib(spark, odd_dir, tmp_path):
    for k in (2, 3):
        run(
            f"train --store {odd_dir}/news_docs.parquet --mllib --k {k} --model {tmp_path}/model"
        )
    assert len(PipelineModel.load(f"{tmp_path}/model").stages[-1].clusterCenters()) == 3


def test_trains_and_queries_word_vectors(spark, odd_dir, tmp_path, capsys):
    run(
        f"train-words --store {odd_dir}/news_docs.parquet --size 4 --vectors {tmp_path}"
    )
    run(f"synonyms --vectors {tmp_path} --neighbours 2 river unheard")
    assert capsys.readouterr().out.count("|river ") == 2
    main(["embed", "--vectors", str(tmp_path), "river unheard rice"])
    assert "|0        |3       |2      |[" in capsys.readouterr().out


def test_lists_and_runs_named_queries(spark, odd_dir, tmp_path, capsys):
    run("list")
    assert "bucket_idf: The document frequency" in capsys.readouterr().out
    run(f"query bucket_idf {odd_dir} --out {tmp_path}")
    assert Table(str(tmp_path), "bucket int").read(spark).count() == 20
