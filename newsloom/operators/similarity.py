"""Semantic similarity search over words, articles and saved searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators import corpus
from newsloom.operators.embeddings import WordModel
from newsloom.operators.joins import Lookup, lookup_join
from newsloom.operators.neighbours import N_PROBES, ExactSearch, find_approx_neighbours
from newsloom.operators.versions import article_key
from newsloom.session import repartition_small_scan


def find_nearest_words(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest other words as `(query_word, place, word, similarity)`.

    Each distinct `word` in `queries` is looked up verbatim; out-of-vocabulary words yield no rows.
    """
    query_vectors = vectors.join(queries.select("word").distinct(), "word")
    neighbours = ExactSearch(_to_word_points(query_vectors)).nearest(
        _to_word_points(repartition_small_scan(vectors)), k
    )
    return neighbours.toDF("query_word", "place", "word", "similarity")


def add_pair_embeddings(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `query_embedding` and `embedding` from stored `vectors` to `find_nearest_words` rows."""
    embeddings = vectors.select("word", "embedding")
    with_query_embedding = pairs.join(
        embeddings.toDF("query_word", "query_embedding"), "query_word"
    )
    joined = Lookup.stored(embeddings, "word").join(with_query_embedding)
    return joined.select(*pairs.columns, "query_embedding", "embedding")


def answer_word_queries(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the nearest words for each distinct `query_id`, searching each word only once."""
    distinct_queries = queries.select(
        "query_id", F.col("word").alias("query_word")
    ).distinct()
    results = lookup_join(
        distinct_queries, find_nearest_words(vectors, queries, k), "query_word"
    )
    return results.select("query_id", "place", "query_word", "word", "similarity")


def build_thesaurus(
    vectors: DataFrame, k: int, n_probes: int | None = N_PROBES
) -> DataFrame:
    """Return every word's `k` nearest other words as `(word, place, neighbour, similarity)`."""
    neighbours = find_approx_neighbours(
        _to_word_points(repartition_small_scan(vectors)), k, n_probes
    )
    return neighbours.toDF("word", "place", "neighbour", "similarity")


def find_related_articles(
    documents: DataFrame, model: WordModel, k: int, n_probes: int | None = N_PROBES
) -> DataFrame:
    """Return each document's `k` nearest neighbours, excluding versions of the same article."""
    keyed = documents.select(
        F.col("doc_id").alias("id"), article_key().alias("group"), "article"
    )
    neighbours = find_approx_neighbours(
        model.embed_articles(keyed, ["id", "group"]), k, n_probes
    )
    return neighbours.toDF("doc_id", "place", "related_doc_id", "similarity")


def embed_searches(searches: DataFrame, model: WordModel) -> ExactSearch:
    """Embed saved searches as query vectors, treating each phrase as an article."""
    phrases = corpus.as_articles(searches, "phrase").withColumnRenamed(
        "search_id", "id"
    )
    return ExactSearch(model.embed_articles(phrases, ["id"]))


def semantic_search(
    documents: DataFrame, searches: DataFrame, model: WordModel, k: int
) -> DataFrame:
    """Return each search's exact top `k` documents as `(search_id, place, doc_id, similarity)`."""
    articles = model.embed_articles(documents.withColumnRenamed("doc_id", "id"), ["id"])
    neighbours = embed_searches(searches, model).nearest(articles, k)
    return neighbours.toDF("search_id", "place", "doc_id", "similarity")


def match_saved_searches(
    articles: DataFrame,
    keys: Sequence[str],
    embedded_searches: ExactSearch,
    model: WordModel,
    min_similarity: float,
) -> DataFrame:
    """Return `(*keys, search_id, similarity)` for article-search pairs meeting `min_similarity`."""
    embedded = model.embed_articles(articles, keys).select(
        F.struct(*keys).alias("id"), "embedding"
    )
    matches = embedded_searches.similar(embedded, min_similarity)
    return matches.select(
        "item_id.*", F.col("query_id").alias("search_id"), "similarity"
    )


def _to_word_points(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("word").alias("id"), F.col("word").alias("group"), "embedding"
    )
