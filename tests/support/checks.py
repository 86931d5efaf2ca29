"""Invariant and quality checks for results that have no single correct value."""

from collections import Counter, defaultdict
from datetime import UTC
from itertools import groupby

import numpy as np

from newsloom.plans.common_sql import MESSAGES
from tests.support import brute_force as slow
from tests.support.frames import run_duckdb_sql, read_table_rows


def load_stop_words(data_dir):
    return {row["word"] for row in read_table_rows(data_dir, "stop_words")}


def load_documents(data_dir, category=None):
    documents = read_table_rows(data_dir, "news_docs")
    return [row for row in documents if category in (None, row["category"])]


def load_messages(data_dir):
    """Return the decodable messages in chronological order."""
    order_by = "sent_at, msg_partition, msg_offset"
    return run_duckdb_sql(
        data_dir, f"WITH {MESSAGES} SELECT * FROM accepted ORDER BY {order_by}"
    )


def load_models(data_dir):
    """Return the saved models, ordered from oldest to newest."""
    models = read_table_rows(data_dir, "cluster_models")
    return sorted(models, key=lambda model: (model["saved_at"], model["model_id"]))


def compute_hashed_counts(data_dir, items, **kwargs):
    return slow.hashed_counts(
        [item["article"] for item in items], load_stop_words(data_dir), **kwargs
    )


def compute_features(data_dir, items, idf=None, **kwargs):
    """Return L2-normalised hashed TF-IDF vectors, fitting the IDF on `items` if none is given."""
    counts = compute_hashed_counts(data_dir, items, **kwargs)
    return slow.normalise_rows(
        counts * (slow.compute_idf(counts) if idf is None else idf)
    )


def align_rows_to_items(items, rows, key="doc_id"):
    """Return `rows` in the order of `items`, asserting that each item has exactly one row."""
    by_key = {row[key]: row for row in rows}
    assert len(rows) == len(by_key) == len(items)
    return [by_key[item[key]] for item in items]


def column(rows, name):
    return np.array([row[name] for row in rows])


def assert_good_clusters(points, labels, k, slack=1.2):
    """Assert that identical points share a label and that the clustering is near-optimal.

    Given enough distinct points, the cost must be at most `slack` times the best of ten runs.
    """
    assert set(labels) <= set(range(k))
    labelled = {(point.tobytes(), label) for point, label in zip(points, labels)}
    n_distinct = len({point for point, _ in labelled})
    assert len(labelled) == n_distinct
    if n_distinct >= 100:
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        sq_distances = slow.squared_distances(
            points, [points[labels == label].mean(axis=0) for label in unique_labels]
        )
        assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.9
        assert sq_distances[
            np.arange(len(assignments)), assignments
        ].sum() <= slack * slow.best_kmeans_cost(points, k)


def check_neighbour_recall(rows, vectors, groups, k):
    """Validate `(id, rank, neighbour id, cosine similarity)` rows and return recall@k."""
    index_by_id = {item_id: i for i, item_id in enumerate(vectors)}
    points = slow.normalise_rows(list(vectors.values()))
    group_ids = np.unique(
        [str(groups[item_id]) for item_id in vectors], return_inverse=True
    )[1]
    neighbours, n_hits = defaultdict(list), 0
    for query, rank, neighbour_id, similarity in sorted(rows):
        neighbours[index_by_id[query]].append(
            (rank, index_by_id[neighbour_id], similarity)
        )
    for query, point in enumerate(points):
        cosines = np.where(group_ids != group_ids[query], points @ point, -np.inf)
        n_expected = min(k, np.isfinite(cosines).sum())
        assert [rank for rank, _, _ in neighbours[query]] == list(
            range(1, n_expected + 1)
        )
        if n_expected:
            _, neighbour_indices, similarities = map(np.array, zip(*neighbours[query]))
            assert len(set(neighbour_indices)) == n_expected
            assert np.allclose(
                similarities, cosines[neighbour_indices], rtol=0, atol=1e-9
            )
            assert (np.diff(similarities) <= 1e-9).all()
            n_hits += (
                similarities >= np.partition(cosines, -n_expected)[-n_expected] - 1e-6
            ).sum()
    return n_hits / len(rows)


def compute_cooccurrence_lift(vectors, articles, stop_words):
    """Return frequent words' mean co-occurrence with their nearest neighbour, relative to all pairs.

    Co-occurrence is the Jaccard similarity of the sets of documents that contain each word.
    """
    texts = [slow.words_of(article) for article in articles]
    counts = Counter(word for text in texts for word in text if word not in stop_words)
    vocab = {
        word: i for i, word in enumerate(word for word, n in counts.items() if n >= 20)
    }
    term_doc_matrix = np.zeros((len(vocab), len(texts)), np.float32)
    for i, text in enumerate(texts):
        term_doc_matrix[[vocab[word] for word in text if word in vocab], i] = 1
    cooccurrences = term_doc_matrix @ term_doc_matrix.T
    doc_freqs = term_doc_matrix.sum(axis=1)
    jaccard = cooccurrences / (doc_freqs[:, None] + doc_freqs - cooccurrences)
    points = slow.normalise_rows([vectors[word] for word in vocab])
    nearest = (points @ points.T - 3 * np.eye(len(vocab))).argmax(axis=1)
    baseline = jaccard[~np.eye(len(vocab), dtype=bool)].mean()
    return jaccard[np.arange(len(vocab)), nearest].mean() / baseline


def reference_daily_centres(data_dir):
    """Update the latest model with each day's messages and return the daily centres and weights."""
    model, rows = load_models(data_dir)[-1], []
    centres = np.array(model["centres"])
    weights = [1] * len(model["centres"])
    for day, messages in groupby(
        load_messages(data_dir), lambda m: m["sent_at"].astimezone(UTC).date()
    ):
        points = compute_features(data_dir, list(messages), model["idf"])
        labels = slow.squared_distances(points, centres).argmin(axis=1)
        for j, weight in enumerate(weights):
            cluster_points = points[labels == j]
            weights[j] += len(cluster_points)
            centres[j] = (weight * centres[j] + cluster_points.sum(axis=0)) / weights[j]
            updated_state = dict(weight=weights[j], centre=centres[j].tolist())
            rows.append(
                dict(
                    sent_day=day,
                    cluster_no=j,
                    n_messages=len(cluster_points),
                    **updated_state,
                )
            )
    return rows


def assert_model_rollover(data_dir, rows, model_column, cutoff):
    """Assert that each message is scored by the model that was active when it was sent.

    The second model's training data must include the new documents that arrived before `cutoff`.
    """
    topic_records = [
        row
        for row in read_table_rows(data_dir, "news_messages")
        if row["topic"] == "news"
    ]
    cutoff_offsets = defaultdict(lambda: np.inf)
    for row in (record for record in topic_records if record["sent_at"] >= cutoff):
        cutoff_offsets[row["msg_partition"]] = min(
            cutoff_offsets[row["msg_partition"]], row["msg_offset"]
        )
    messages = load_messages(data_dir)
    stored_docs = load_documents(data_dir, "asia")
    excluded_links = {
        None,
        "",
        *(document["link"] for document in load_documents(data_dir)),
    }
    pre_cutoff = [
        m for m in messages if m["msg_offset"] < cutoff_offsets[m["msg_partition"]]
    ]
    new_docs = {
        m["link"]: m
        for m in pre_cutoff
        if m["category"] == "asia" and m["link"] not in excluded_links
    }

    by_position = {(row["msg_partition"], row["msg_offset"]): row for row in rows}
    assert len(rows) == len(by_position) == len(messages) and new_docs
    for version, corpus in {
        1: stored_docs,
        2: [*stored_docs, *new_docs.values()],
    }.items():
        model_messages = [
            message
            for message in messages
            if 1 + (message["sent_at"] >= cutoff) == version
        ]
        scored = [
            by_position[message["msg_partition"], message["msg_offset"]]
            for message in model_messages
        ]
        points = column(scored, "features")
        centres = column(scored, "centre")
        assert set(column(scored, model_column)) == {version}
        idf = slow.compute_idf(compute_hashed_counts(data_dir, corpus))
        assert np.allclose(points, compute_features(data_dir, model_messages, idf))
        min_sq_dist = slow.squared_distances(points, np.unique(centres, axis=0)).min(
            axis=1
        )
        assert np.allclose(((points - centres) ** 2).sum(axis=1), min_sq_dist)
