"""Train word vectors for immediate use or save them for lookup jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.skip_gram import Word2VecSettings
from newsloom.operators import corpus, similarity
from newsloom.operators.embeddings import WordModel
from newsloom.operators.word2vec import train_word_vectors
from newsloom.session import create_dataframe, materialise, repartition_small_scan
from newsloom.sources.stores import Store
from newsloom.sources.tables import Table

COUNTED_WORD_VECTOR = f"{schemas.WORD_VECTOR_SCHEMA}, n_occurrences bigint"
PREVIEW_ROWS = 3


def train_words(
    spark: SparkSession,
    source: Store,
    category: str | None,
    settings: Word2VecSettings = Word2VecSettings(),
) -> DataFrame:
    """Train Word2Vec on a category (all if `None`), returning `(word, n_occurrences, embedding)`."""
    articles = corpus.filter_by_category(source.read(spark), category).select(
        "doc_id", "article"
    )
    return train_word_vectors(repartition_small_scan(articles), settings)


def train_and_save(
    spark: SparkSession,
    source: Store,
    category: str | None,
    path: str,
    settings: Word2VecSettings,
) -> Table:
    """Train word vectors and overwrite the table at `path`, using the schema lookup jobs expect."""
    vectors = train_words(spark, source, category, settings)
    table = Table(path, COUNTED_WORD_VECTOR)
    table.replace(
        vectors.withColumn("embedding", F.col("embedding").cast("array<float>"))
    )
    return table


def find_synonyms(
    spark: SparkSession,
    source: Store,
    category: str | None,
    query_words: DataFrame,
    k: int = 5,
    settings: Word2VecSettings = Word2VecSettings(),
) -> DataFrame:
    """Train word vectors and find the `k` nearest neighbours of each `word` in `query_words`.

    Skips out-of-vocabulary words. Prints a three-row preview.
    """
    vectors = train_words(spark, source, category, settings)
    pairs = similarity.find_nearest_words(vectors, query_words, k)
    return _show_preview(similarity.add_pair_embeddings(pairs, vectors))


def embed_phrases(
    spark: SparkSession,
    source: Store,
    category: str | None,
    phrases: DataFrame,
    token_column: str = "tokens",
    id_column: str = "phrase_id",
    settings: Word2VecSettings = Word2VecSettings(),
) -> DataFrame:
    """Train word vectors and embed each tokenised phrase. Prints a three-row preview."""
    model = WordModel(train_words(spark, source, category, settings), settings.size)
    return _show_preview(model.embed_tokens(phrases, id_column, token_column))


def phrases_from_sentences(spark: SparkSession, sentences: Sequence[str]) -> DataFrame:
    """Create a DataFrame of phrases with sequential IDs by splitting each sentence on spaces."""
    rows = enumerate(sentence.split(" ") for sentence in sentences)
    return create_dataframe(spark, rows, schemas.TOKEN_PHRASE_SCHEMA)


def _show_preview(result: DataFrame) -> DataFrame:
    result = materialise(result)
    result.show(PREVIEW_ROWS)
    return result
