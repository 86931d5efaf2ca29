"""Command-line interface with one subcommand per routine job, plus `query` for named queries.

A store is a folder of Parquet files or `mongodb://host/database.collection`. A topic is a folder
of Parquet files or `kafka://host:port/name`; a folder's topic is `news` unless it ends in `#name`.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.functions.skip_gram import Word2VecSettings
from newsloom.jobs import clusters, crawl, store, words
from newsloom.operators import corpus, similarity
from newsloom.operators.crawl import Crawl, CrawlSettings
from newsloom.operators.embeddings import WordModel
from newsloom.operators.hashing import Hashing
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.ml_stages import build_topic_stages
from newsloom.plans.catalogue import discover_queries
from newsloom.session import build_session, create_dataframe
from newsloom.sources import exports
from newsloom.sources.models import ModelStore, PipelineStore, SavedModel
from newsloom.sources.stores import MongoCollection, Store
from newsloom.sources.tables import Table
from newsloom.sources.topics import FolderTopic, KafkaTopic, Topic
from newsloom.streaming import delivery, ingest, scoring
from newsloom.streaming.consumer import Consumer

Options = argparse.Namespace


def store_at(address: str) -> Store:
    """Return the document store for a path or MongoDB URI."""
    parts = urlsplit(address)
    if not parts.scheme.startswith("mongodb"):
        return Table(address, schemas.DOCUMENT_SCHEMA)
    database, _, collection = parts.path.lstrip("/").partition(".")
    return MongoCollection(
        parts._replace(path="/").geturl(), database, collection or "news"
    )


def topic_at(address: str) -> Topic:
    """Return the topic for a path or Kafka URI."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.lstrip("/") or "news")
    path, _, name = address.partition("#")
    return FolderTopic(path, name or "news")


def run_crawl(spark: SparkSession, options: Options) -> None:
    """Extract items from fetched pages and write them to a store, a topic or both."""
    fetches_df = Table(options.pages, schemas.FETCH_SCHEMA).read(spark)
    start_urls_df = Table(options.start_urls, schemas.START_URL_SCHEMA).read(spark)
    crawl_settings = CrawlSettings(
        options.base_url, options.domain, options.crawler_name
    )
    sinks = {"store": options.store, "publish": options.topic}
    stage_order = {stage: index for index, stage in enumerate(sinks) if sinks[stage]}
    if not stage_order:
        raise ValueError("a crawl needs --store, --topic or both")
    dropped_table = options.dropped and Table(
        options.dropped, schemas.DROPPED_ITEM_SCHEMA
    )
    stage_settings = crawl.StageSettings(
        stage_order, options.store, dropped_table, options.topic
    )
    crawl.run_crawl(Crawl(fetches_df, start_urls_df, crawl_settings), stage_settings)


def run_export(spark: SparkSession, options: Options) -> None:
    """Write the store as JSON lines into a new folder."""
    store.export_store(spark, options.store, options.folder)


def run_import(spark: SparkSession, options: Options) -> None:
    """Append a folder of JSON lines to the store, quarantining corrupt lines."""
    lines_df = exports.read_lines(spark, options.folder)
    quarantine = Table(options.quarantine, store.CORRUPT_LINE)
    store.import_export(lines_df, options.store, quarantine, options.batch)


def run_dump(spark: SparkSession, options: Options) -> None:
    """Write the articles as `(id,text)` lines into a new folder."""
    store.dump_corpus(spark, options.store, options.category, options.folder)


def run_compact(spark: SparkSession, options: Options) -> None:
    """Write the latest document for each link to another table."""
    store.compact_store(spark, options.store, options.out)


def run_merge(spark: SparkSession, options: Options) -> None:
    """Upsert the topic's latest articles into a table with one document per link."""
    store.merge_topic(spark, options.topic, options.out, _quarantine_table(options))


def run_republish(spark: SparkSession, options: Options) -> None:
    """Publish every stored document to the topic in the crawler's message format."""
    store.republish(spark, options.store, options.topic, options.crawler_name)


def run_train(spark: SparkSession, options: Options) -> None:
    """Fit a topic model on the store, plus a topic's unstored articles, and activate it."""
    vectoriser = Hashing(_stop_words(spark, options), options.buckets)
    settings = KMeansSettings(options.k, options.seed)
    if options.mllib:
        if options.topic or options.keep_earlier:
            raise ValueError("--mllib goes with neither --topic nor --keep-earlier")
        pipeline = PipelineStore(options.model)
        stages = build_topic_stages(vectoriser, settings)
        clusters.train_pipeline(
            spark, options.store, options.category, pipeline, stages
        )
        return
    models = ModelStore(options.model, keep_earlier=options.keep_earlier)
    train_args = options.category, models, vectoriser, settings
    if options.topic:
        training = clusters.retrain_topic_model(
            spark, options.store, options.topic, *train_args
        )
    else:
        training = clusters.train_topic_model(spark, options.store, *train_args)
    training.labelled.groupBy("prediction").count().orderBy("prediction").show(
        options.k
    )


def run_refine(spark: SparkSession, options: Options) -> None:
    """Refit the active model's centroids on the whole store, preserving cluster ids."""
    models = ModelStore(
        options.model, _stop_words(spark, options), options.keep_earlier
    )
    clusters.refine_topic_model(spark, options.store, models, models).drop(
        "centre"
    ).show()


def run_score(spark: SparkSession, options: Options) -> None:
    """Label every stored article with a saved topic model."""
    clusters.score_store(
        spark, options.store, _load_saved_model(spark, options), options.out
    )


def run_watch(spark: SparkSession, options: Options) -> None:
    """Stream the topic's records to a table and show ten from each batch."""
    sink = Table(options.out, delivery.DELIVERED_RECORD)
    delivery.deliver_records(
        spark, options.topic, sink, _build_consumer(options)
    ).awaitTermination()


def run_store_stream(spark: SparkSession, options: Options) -> None:
    """Store every complete article that arrives on the topic."""
    ingest.store_messages(
        spark,
        options.topic,
        options.store,
        _quarantine_table(options),
        _build_consumer(options),
    ).awaitTermination()


def run_score_stream(spark: SparkSession, options: Options) -> None:
    """Label every article that arrives on the topic with a saved topic model."""
    if options.mllib and options.in_force:
        raise ValueError("--in-force needs a table of models, not an MLlib pipeline")
    models = _load_saved_model(spark, options)
    sink = Table(options.out, f"{scoring.SCORED_MESSAGE}, model_id bigint")
    start_stream = (
        scoring.score_with_model_in_force if options.in_force else scoring.score_topic
    )
    start_stream(
        spark,
        options.topic,
        models,
        sink,
        _quarantine_table(options),
        _build_consumer(options),
    ).awaitTermination()


def run_train_words(spark: SparkSession, options: Options) -> None:
    """Train word vectors on stored articles, overwriting any previously saved vectors."""
    model_args = options.size, options.min_count
    settings = Word2VecSettings(*model_args, seed=options.seed, n_epochs=options.epochs)
    words.train_and_save(
        spark, options.store, options.category, options.vectors, settings
    )


def run_synonyms(spark: SparkSession, options: Options) -> None:
    """Show the nearest neighbours of the given words, using saved word vectors."""
    vectors_df = Table(options.vectors, schemas.WORD_VECTOR_SCHEMA).read(spark)
    query_df = create_dataframe(spark, zip(options.texts), "word string")
    nearest_df = similarity.find_nearest_words(
        vectors_df, query_df, options.neighbours
    ).orderBy("query_word", "place")
    nearest_df.show(len(options.texts) * options.neighbours, truncate=False)


def run_embed(spark: SparkSession, options: Options) -> None:
    """Show each sentence's embedding, computed as the mean of its saved word vectors."""
    model = WordModel(Table(options.vectors, schemas.WORD_VECTOR_SCHEMA).read(spark))
    embedded_df = model.embed_tokens(
        words.phrases_from_sentences(spark, options.texts), "phrase_id", "tokens"
    )
    embedded_df.drop("known_embeddings").orderBy("phrase_id").show(
        len(options.texts), truncate=False
    )


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of tables; show its first rows, or write all to a table."""
    result_df: DataFrame = discover_queries()[options.name](spark, options.data_dir)
    if options.out:
        Table(options.out, result_df.schema).replace(result_df)
    else:
        result_df.show()


_ARGUMENTS = {
    "--pages": dict(help="the fetch log"),
    "--start-urls": dict(help="the table of index pages where the crawl begins"),
    "--base-url": dict(help="what goes before every month link"),
    "--domain": dict(help="month pages outside this domain are not followed"),
    "--crawler-name": dict(help="the name that signs each message"),
    "--dropped": dict(help="where a crawl to a store reports incomplete items"),
    "--store": dict(type=store_at, help="the document store"),
    "--topic": dict(type=topic_at, help="the news topic"),
    "--category": dict(help="take this category only"),
    "--folder": dict(help="a folder of text files"),
    "--batch": dict(help="a name for this import, so that repeating it adds nothing"),
    "--model": dict(help="where the topic model is saved"),
    "--mllib": dict(action="store_true", help="the model is an MLlib pipeline"),
    "--keep-earlier": dict(
        action="store_true", help="keep earlier models for late messages"
    ),
    "--in-force": dict(
        action="store_true", help="use the model in force when a message was sent"
    ),
    "--stop-words": dict(
        help="a table of stop words, in place of MLlib's English ones"
    ),
    "--buckets": dict(
        type=int, default=Hashing.n_buckets, help="the length of the features"
    ),
    "--k": dict(type=int, default=KMeansSettings.k, help="the number of clusters"),
    "--seed": dict(type=int, default=0),
    "--out": dict(help="the table for the results"),
    "--quarantine": dict(help="where broken messages are set aside"),
    "--checkpoint": dict(help="where the stream keeps its position"),
    "--interval": dict(default=Consumer.interval, help="the time between batches"),
    "--from-latest": dict(
        action="store_true", help="skip what the topic holds at the first start"
    ),
    "--until-drained": dict(
        action="store_true", help="end once the topic has been consumed"
    ),
    "--vectors": dict(help="where the word vectors are saved"),
    "--size": dict(
        type=int, default=Word2VecSettings.size, help="the length of a word vector"
    ),
    "--min-count": dict(
        type=int, default=Word2VecSettings.min_count, help="skip rarer words"
    ),
    "--epochs": dict(
        type=int, default=Word2VecSettings.n_epochs, help="passes over the articles"
    ),
    "--neighbours": dict(type=int, default=5, help="how many words to list"),
    "texts": dict(nargs="+"),
    "name": dict(
        choices=sorted(discover_queries()), metavar="name", help="see `newsloom list`"
    ),
    "data_dir": dict(help="a folder of NAME.parquet tables"),
}
_STREAMING = "--interval --from-latest --until-drained"
# Maps each subcommand to its handler, required flags and remaining arguments.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str, str]] = {
    "crawl": (
        run_crawl,
        "--pages --start-urls --base-url --domain --crawler-name",
        "--store --dropped --topic",
    ),
    "export": (run_export, "--store --folder", ""),
    "import": (run_import, "--folder --store --quarantine", "--batch"),
    "dump": (run_dump, "--store --folder", "--category"),
    "compact": (run_compact, "--store --out", ""),
    "merge": (run_merge, "--topic --out --quarantine", ""),
    "republish": (run_republish, "--store --topic --crawler-name", ""),
    "train": (
        run_train,
        "--store --model",
        "--topic --category --stop-words --buckets --k --seed --keep-earlier --mllib",
    ),
    "refine": (run_refine, "--store --model", "--stop-words --keep-earlier"),
    "score": (run_score, "--store --model --out", "--mllib --stop-words"),
    "watch": (run_watch, "--topic --out --checkpoint", _STREAMING),
    "store-stream": (
        run_store_stream,
        "--topic --store --quarantine --checkpoint",
        _STREAMING,
    ),
    "score-stream": (
        run_score_stream,
        "--topic --model --out --quarantine --checkpoint",
        f"--mllib --in-force --stop-words {_STREAMING}",
    ),
    "train-words": (
        run_train_words,
        "--store --vectors",
        "--category --size --min-count --epochs --seed",
    ),
    "synonyms": (run_synonyms, "--vectors", "--neighbours texts"),
    "embed": (run_embed, "--vectors", "texts"),
    "query": (run_query, "", "name data_dir --out"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in required.split():
            subparser.add_argument(argument, required=True, **_ARGUMENTS[argument])
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand on the active Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def _stop_words(spark: SparkSession, options: Options) -> tuple[str, ...]:
    if options.stop_words:
        return corpus.collect_stop_words(
            Table(options.stop_words, schemas.STOP_WORD_SCHEMA).read(spark)
        )
    return corpus.default_stop_words()


def _load_saved_model(spark: SparkSession, options: Options) -> SavedModel:
    if options.mllib:
        return PipelineStore(options.model)
    return ModelStore(options.model, _stop_words(spark, options))


def _quarantine_table(options: Options) -> Table:
    return Table(options.quarantine, schemas.QUARANTINED_MESSAGE_SCHEMA)


def _build_consumer(options: Options) -> Consumer:
    return Consumer(
        options.checkpoint, options.interval, options.from_latest, options.until_drained
    )
