"""Tests for topic model training queries against NumPy references and best-of-ten k-means."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pytest import approx

from newsloom.jobs import clusters
from newsloom.operators.category_models import CategoryCorpora
from newsloom.operators.hashing import Hashing
from newsloom.operators.kmeans import KMeansSettings, fit_centres
from newsloom.operators.ml_stages import build_topic_stages
from newsloom.plans import streams, training, words_sql
from newsloom.plans.archive import Archive
from newsloom.session import create_dataframe, materialise
from newsloom.sources.models import ModelStore, PipelineStore
from tests.support import brute_force as slow
from tests.support.checks import (
    assert_good_clusters,
    column,
    compute_hashed_counts,
    load_documents,
    compute_features,
    align_rows_to_items,
    load_messages,
    load_models,
)
from tests.support.frames import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_duckdb_sql,
)

POSITION_COLUMNS = "msg_partition", "msg_offset"


def sort_by_position(rows):
    return sorted(rows, key=lambda row: [row[name] for name in POSITION_COLUMNS])


def test_train_article_clusters(spark, data_dir, capsys):
    documents = load_documents(data_dir, "asia")
    rows = align_rows_to_items(
        documents, collect_rows(training.train_article_clusters(spark, data_dir))
    )
    assert column(rows, "features") == approx(compute_features(data_dir, documents))
    assert_good_clusters(column(rows, "features"), column(rows, "prediction"), 10)
    assert "prediction: integer" in capsys.readouterr().out


def test_training_is_independent_of_row_order_and_file_layout(
    spark, sample_dir, tmp_path
):
    archive = Archive(spark, sample_dir)
    shuffled_store = archive.output("shuffled", archive.store.schema)
    shuffled_store.append(
        archive.read("news_docs").repartition(7).sortWithinPartitions("title")
    )
    models = ModelStore(str(tmp_path))
    original_fit, shuffled_fit = (
        clusters.train_topic_model(spark, store, None, models, archive.hashing)
        for store in (archive.store, shuffled_store)
    )
    columns = "doc_id", "prediction", "distance"
    assert_same_rows(
        original_fit.labelled.select(*columns), shuffled_fit.labelled.select(*columns)
    )
    rescored_df = models.load(spark).score(archive.articles())
    assert_same_rows(
        rescored_df.select(*columns), original_fit.labelled.select(*columns)
    )


@pytest.mark.parametrize("n_distinct", [1, 3])
def test_cluster_count_is_capped_by_distinct_vector_count(spark, n_distinct):
    vectors = [[1.0 + i % n_distinct] * 20 for i in range(9)]
    arrays_df = create_dataframe(spark, zip(vectors), "features array<double>")
    points_df = arrays_df.select(array_to_vector("features").alias("features"))
    assert sorted(fit_centres(points_df, KMeansSettings())) == approx(
        np.array(vectors[:n_distinct])
    )


def test_rejects_model_too_large_to_broadcast(spark, odd_dir, tmp_path):
    store = Archive(spark, odd_dir).store
    wide_vectoriser = Hashing((), n_buckets=2**16)
    with pytest.raises(ValueError, match="clusters times buckets"):
        clusters.train_topic_model(
            spark,
            store,
            None,
            ModelStore(str(tmp_path)),
            wide_vectoriser,
            KMeansSettings(k=500),
        )


def test_crawl_to_clusters(spark, data_dir):
    items = [
        item for item in slow.ReferenceCrawl(data_dir).items if slow.is_complete(item)
    ]
    items = [item for item in items if item["category"] == "asia"]
    expected = [
        dict(link=item["link"], title=item["title"], features=features.tolist())
        for item, features in zip(items, compute_features(data_dir, items))
    ]
    rows = collect_rows(training.crawl_to_clusters(spark, data_dir))
    assert_same_rows(select_columns(rows, "link", "title", "features"), expected)
    assert_good_clusters(column(rows, "features"), column(rows, "prediction"), 10)


def test_cluster_whole_store(spark, data_dir):
    documents = load_documents(data_dir)
    hashing_kwargs = dict(n_buckets=4096, split=slow.words_of)
    rows = align_rows_to_items(
        documents, collect_rows(training.cluster_whole_store(spark, data_dir))
    )
    n_buckets_used = (
        compute_hashed_counts(data_dir, documents, **hashing_kwargs) > 0
    ).sum(axis=1)
    assert column(rows, "n_buckets_used").tolist() == n_buckets_used.tolist()
    points = compute_features(data_dir, documents, **hashing_kwargs)
    assert_good_clusters(points, column(rows, "prediction"), 50, slack=1.15)


def test_retrain_and_replace_model(spark, data_dir):
    excluded_links = {
        None,
        "",
        *(document["link"] for document in load_documents(data_dir)),
    }
    messages = [
        message for message in load_messages(data_dir) if message["category"] == "asia"
    ]
    new_by_link = {
        message["link"]: message
        for message in messages
        if message["link"] not in excluded_links
    }
    corpus = [*load_documents(data_dir, "asia"), *new_by_link.values()]
    points = compute_features(data_dir, corpus)

    (model,) = collect_rows(training.retrain_and_replace_model(spark, data_dir))
    assert new_by_link and model["n_docs"] == len(corpus)
    assert model["idf"] == approx(
        slow.compute_idf(compute_hashed_counts(data_dir, corpus))
    )
    distances = slow.squared_distances(points, np.array(model["centres"]))
    assert model["cost"] == approx(distances.min(axis=1).sum())
    assert_good_clusters(points, distances.argmin(axis=1), 10)


def test_refine_saved_centres(spark, data_dir):
    model = load_models(data_dir)[-1]
    points = compute_features(data_dir, load_documents(data_dir), model["idf"])
    centres, n_iterations = slow.run_lloyd(points, np.array(model["centres"]))
    distances = slow.squared_distances(points, centres)
    expected = [
        dict(
            cluster_no=j,
            centre=centre.tolist(),
            n_docs=int((distances.argmin(axis=1) == j).sum()),
            cost=float(distances[distances.argmin(axis=1) == j, j].sum()),
            rounds=n_iterations,
        )
        for j, centre in enumerate(centres)
    ]
    assert_same_rows(training.refine_saved_centres(spark, data_dir), expected)


def test_choose_cluster_count(spark, data_dir):
    points = compute_features(data_dir, load_documents(data_dir, "asia"))
    rows = collect_rows(training.choose_cluster_count(spark, data_dir))
    assert [(row["k"], row["n_docs"]) for row in rows] == [
        (k, len(points)) for k in (2, 5, 10, 20, 40)
    ]
    for row in rows:
        distances = slow.squared_distances(points, np.array(row["centres"]))
        assert row["cost"] == approx(distances.min(axis=1).sum(), abs=1e-9)
        assert row["silhouette"] == approx(
            slow.silhouette_scores(points, distances.argmin(axis=1)).mean()
        )
        assert_good_clusters(points, distances.argmin(axis=1), row["k"])
    best = max(rows, key=lambda row: row["silhouette"])
    assert [row["chosen"] for row in rows] == [row is best for row in rows]


def assert_valid_category_models(data_dir, rows):
    documents = [
        document for document in load_documents(data_dir) if document["category"]
    ]
    by_category = defaultdict(list)
    for document, row in zip(documents, align_rows_to_items(documents, rows)):
        assert row["category"] == document["category"]
        by_category[row["category"]].append({**document, **row})
    for category_rows in by_category.values():
        assert column(category_rows, "features") == approx(
            compute_features(data_dir, category_rows)
        )
        assert_good_clusters(
            column(category_rows, "features"),
            column(category_rows, "prediction"),
            10,
            1.25,
        )


def test_clusters_per_category(spark, data_dir):
    assert_valid_category_models(
        data_dir, collect_rows(training.clusters_per_category(spark, data_dir))
    )


def test_category_exceeding_single_task_limit_produces_same_model(spark, sample_dir):
    archive = Archive(spark, sample_dir)
    corpora = CategoryCorpora(archive.articles(), archive.hashing)
    models_df = materialise(corpora.fit(KMeansSettings(n_starts=3), task_points=60))
    rows = collect_rows(corpora.label(models_df))
    assert_valid_category_models(sample_dir, rows)
    assert_same_rows(models_df, corpora.fit(KMeansSettings(n_starts=3)))

    asia_rows = [row for row in rows if row["category"] == "asia"]
    points = column(asia_rows, "features")
    labels = column(asia_rows, "prediction")
    centres = next(
        row["centres"] for row in collect_rows(models_df) if row["category"] == "asia"
    )
    assert len(asia_rows) > 120
    for label in set(labels):
        assert centres[label] == approx(points[labels == label].mean(axis=0))


def test_cluster_article_vectors(spark, data_dir):
    embedding_rows = run_duckdb_sql(data_dir, words_sql.ARTICLE_VECTORS)
    nonzero_rows = [row for row in embedding_rows if any(row["embedding"])]
    rows = align_rows_to_items(
        nonzero_rows, collect_rows(training.cluster_article_vectors(spark, data_dir))
    )
    assert column(rows, "features") == approx(
        slow.normalise_rows(column(nonzero_rows, "embedding"))
    )
    assert_good_clusters(column(rows, "features"), column(rows, "prediction"), 10)


def test_classify_new_articles(spark, data_dir, sample_dir):
    documents = load_documents(data_dir)
    excluded_links = {None, "", *(document["link"] for document in documents)}
    new_messages = sort_by_position(
        message
        for message in load_messages(data_dir)
        if message["link"] not in excluded_links
    )
    rows = sort_by_position(
        collect_rows(training.classify_new_articles(spark, data_dir))
    )
    assert select_columns(
        rows, *POSITION_COLUMNS, "link", "category"
    ) == select_columns(new_messages, *POSITION_COLUMNS, "link", "category")
    assert {row["suggested"] for row in rows} <= {d["category"] for d in documents} - {
        None,
        "",
    }

    texts = [
        " ".join(sorted(slow.words_of(message["article"]))) for message in new_messages
    ]
    assert len(set(zip(texts, column(rows, "suggested")))) == len(set(texts))
    if data_dir == sample_dir:
        assert (
            np.mean([r["suggested"] == r["category"] for r in rows if r["category"]])
            >= 0.6
        )


def test_classifier_accuracy(spark, data_dir):
    predictions = collect_rows(training.classify_new_articles(spark, data_dir))
    label_pairs = [
        (row["category"], row["suggested"]) for row in predictions if row["category"]
    ]
    label_counts, predicted_counts = map(Counter, zip(*label_pairs))
    true_positives = Counter(
        category for category, predicted in label_pairs if category == predicted
    )
    expected = [
        dict(
            category=category,
            n_filed=label_counts[category],
            n_suggested=predicted_counts[category],
            n_agreed=true_positives[category],
            precision=(
                true_positives[category] / predicted_counts[category]
                if predicted_counts[category]
                else None
            ),
            recall=(
                true_positives[category] / label_counts[category]
                if label_counts[category]
                else None
            ),
        )
        for category in label_counts + predicted_counts
    ]
    assert_same_rows(training.classifier_accuracy(spark, data_dir), expected)


def test_train_then_score_stream(spark, data_dir):
    idf = slow.compute_idf(
        compute_hashed_counts(data_dir, load_documents(data_dir, "asia"))
    )
    messages = sort_by_position(load_messages(data_dir))
    rows = sort_by_position(
        collect_rows(streams.train_then_score_stream(spark, data_dir))
    )
    assert select_columns(rows, *POSITION_COLUMNS, "link") == select_columns(
        messages, *POSITION_COLUMNS, "link"
    )
    points = column(rows, "features")
    assigned_centres = column(rows, "centre")
    assert points == approx(compute_features(data_dir, messages, idf))

    centres = {(row["prediction"], tuple(row["centre"])) for row in rows}
    assert len(centres) == len(dict(centres))
    min_distances = slow.squared_distances(
        points, np.array(list(dict(centres).values()))
    ).min(axis=1)
    assert ((points - assigned_centres) ** 2).sum(axis=1) == approx(min_distances)


def test_mllib_pipeline_predictions_match_topic_model(spark, odd_dir, tmp_path):
    archive = Archive(spark, odd_dir)
    models = ModelStore(str(tmp_path))
    model = clusters.train_topic_model(
        spark, archive.store, "asia", models, archive.hashing
    ).model
    scored_df = model.score(archive.articles()).select(
        "doc_id", "category", "prediction"
    )
    assert_same_rows(training.train_mllib_pipeline(spark, odd_dir), scored_df)

    messages = load_messages(odd_dir)
    distances = slow.squared_distances(
        compute_features(odd_dir, messages, model.idf), np.array(model.centres)
    )
    expected = [
        {**row, "prediction": int(j)}
        for row, j in zip(messages, distances.argmin(axis=1))
    ]
    streamed_df = streams.stream_score_mllib_pipeline(spark, odd_dir)
    assert_same_rows(
        streamed_df, select_columns(expected, *POSITION_COLUMNS, "link", "prediction")
    )


def test_saved_pipeline_loads_for_scoring_only_with_standard_stages(
    spark, odd_dir, tmp_path
):
    archive = Archive(spark, odd_dir)
    models = PipelineStore(str(tmp_path / "pipeline"))
    stages = build_topic_stages(archive.hashing, KMeansSettings(k=3))
    fitted_pipeline = clusters.train_pipeline(
        spark, archive.store, "asia", models, stages
    )
    loaded_model = models.load(spark)
    assert loaded_model.hashing == archive.hashing
    assert loaded_model.centres == [
        centre.tolist() for centre in fitted_pipeline.stages[-1].clusterCenters()
    ]

    custom_stages = [stages[0], HashingTF(inputCol="tokens", outputCol="counts")]
    custom_pipeline = clusters.train_pipeline(
        spark, archive.store, "asia", models, custom_stages
    )
    assert len(custom_pipeline.stages) == 2
    with pytest.raises(ValueError, match="expected a pipeline of Tokenizer"):
        models.load(spark)
