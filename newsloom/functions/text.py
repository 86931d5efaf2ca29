"""Convert an article's paragraphs to normalised text, tokens and words.

*Tokens* are what the topic model hashes: the text split at every separator, so consecutive
separators produce empty tokens. *Words* are the non-empty tokens. *Terms* are the words
that are not stop words.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind

# Sentence punctuation and ASCII whitespace are the only word separators.
PUNCTUATION = ".,!?"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SEPARATORS = PUNCTUATION + WHITE_SPACE


def article_text(article: Column | str = "article", separator: str = "") -> Column:
    """Join the non-null paragraphs in order, returning an empty string for a null article."""
    return F.coalesce(F.array_join(article, separator), F.lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain `lower` would depend on each executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalise(text: Column) -> Column:
    """Lowercase the text and replace each punctuation mark and line feed with a space."""
    return F.regexp_replace(lower_case(text), f"[{PUNCTUATION}\n]", " ")


def tokens(text: Column) -> Column:
    """Return the tokens that MLlib's `Tokenizer` would produce for the normalised text.

    Leading and inner empty tokens are kept; trailing ones are dropped. An empty string yields one
    empty token, and a string containing only separators yields none.
    """
    separators = F.lit(SEPARATORS)
    only_separators = (F.ltrim(text, separators) == "") & (text != "")
    token_array = F.split(F.rtrim(lower_case(text), separators), f"[{SEPARATORS}]")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        token_array
    )


def words(text: Column) -> Column:
    """Return the lowercased words of a text, in order."""
    return F.regexp_extract_all(lower_case(text), F.lit(f"[^{SEPARATORS}]+"), 0)


def exclude_values(column: str, excluded: Iterable[str]) -> Column:
    """Filter the `excluded` values out of the named array column, preserving duplicates."""
    # Build one SQL expression, as `isin` makes a JVM call per word. Hex literals need no escaping.
    sql_literals = ", ".join(
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
        for word in excluded
    )
    if not sql_literals:
        return F.col(column)
    return F.expr(f"filter(`{column}`, entry -> entry NOT IN ({sql_literals}))")


def count_terms(terms: Column | str) -> Column:
    """Return a struct of an array's sorted distinct `terms` and their cumulative counts, `totals`.

    Terms are counted within the row, without a shuffle. Two flat arrays take half the space of one
    array of pairs.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def get_run_end(term: Column, i: Column) -> Column:
            return F.when(term == F.get(sorted_terms, i + 1), 0).otherwise(i + 1)

        def build_counts(run_ends: Column) -> Column:
            distinct_terms = F.transform(run_ends, lambda end: sorted_terms[end - 1])
            return F.struct(distinct_terms.alias("terms"), run_ends.alias("totals"))

        return bind(
            F.array_remove(F.transform(sorted_terms, get_run_end), 0), build_counts
        )

    return bind(F.sort_array(terms), run_length_encode)


def inverse_document_frequency(doc_freq: Column, n_docs: Column) -> Column:
    """Return the smoothed IDF, `ln((N + 1) / (df + 1))`; zero for a term in every document."""
    return F.log((n_docs + 1) / (doc_freq + 1))
