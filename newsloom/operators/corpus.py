"""Article normalisation and tokenisation. Each step reads `article` and keeps other columns."""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import text
from newsloom.operators.joins import collect_bounded

MAX_STOP_WORDS = 100_000


def collect_stop_words(stop_words: DataFrame) -> tuple[str, ...]:
    """Collect a stop-word table to the driver, as every task needs the full list."""
    rows = collect_bounded(stop_words.select("word"), MAX_STOP_WORDS, "stop words")
    return tuple(sorted(row.word for row in rows))


def default_stop_words() -> tuple[str, ...]:
    """Return MLlib's English stop words, for callers without a custom list."""
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))


def filter_by_category(documents: DataFrame, category: str | None) -> DataFrame:
    """Filter documents by exact category, or keep all for `None`. The predicate is pushed down."""
    return (
        documents
        if category is None
        else documents.filter(F.col("category") == category)
    )


def as_articles(df: DataFrame, text_column: str) -> DataFrame:
    """Wrap a plain text column as a single-paragraph `article`."""
    return df.withColumn("article", F.array(text_column))


def normalise_articles(articles: DataFrame, separator: str = "") -> DataFrame:
    """Join the paragraphs of `article` with `separator` and normalise the text."""
    return articles.withColumn(
        "article", text.normalise(text.article_text(separator=separator))
    )


def format_corpus_lines(documents: DataFrame) -> DataFrame:
    """Format each `doc_id` and normalised `article` as one `line` of the form `(id,text)`."""
    single_line = F.replace("article", F.lit("\r"), F.lit(" "))
    return documents.select(
        F.format_string("(%s,%s)", "doc_id", single_line).alias("line")
    )


def with_tokens(articles: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Add `tokens` and `kept`, the tokens without stop words. Empty tokens are preserved."""
    tokenised = articles.withColumn("tokens", text.tokens(text.article_text()))
    return tokenised.withColumn("kept", text.exclude_values("tokens", stop_words))


def with_words(articles: DataFrame) -> DataFrame:
    """Add `words`, including stop words."""
    return articles.withColumn("words", text.words(text.article_text()))


def with_terms(articles: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Add `terms`: the words that are not stop words, preserving order and duplicates."""
    tokenised = articles.withColumn("terms", text.words(text.article_text()))
    return tokenised.withColumn("terms", text.exclude_values("terms", stop_words))


def explode_term_counts(term_counts: DataFrame, *extra_fields: str) -> DataFrame:
    """Explode `tally` (see `text.count_terms`) into one row per `term`, with its frequency `tf`.

    `extra_fields` names additional arrays in `tally`; each row gets the element for its term.
    """
    exploded = term_counts.select(
        "*", F.posexplode("tally.terms").alias("term_no", "term")
    )
    cumulative_counts = F.col("tally.totals")
    i = F.col("term_no")
    tf = cumulative_counts[i] - F.coalesce(F.get(cumulative_counts, i - 1), F.lit(0))
    extra_columns = {name: F.col("tally")[name][i] for name in extra_fields}
    return exploded.withColumns({"tf": tf, **extra_columns}).drop("tally", "term_no")
