"""Corpus pipeline: language ID, boilerplate removal, deduplication, decontamination, tokenisation.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor only requires recomputing the current stage.

Every stage processes texts without truncation and returns no rows for empty input. All stages but
the last preserve their input columns, including extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.boilerplate import BoilerplateRule
from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.documents import read_benchmark, read_documents, use_small_batches
from newsloom.llm.language import LanguageModel
from newsloom.llm.near_duplicates import NearDuplicates
from newsloom.llm.pieces import load_codec
from newsloom.llm.queries import PIECE_MODEL, tokenizer_file
from newsloom.session import new_work_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those it cannot identify.

    Texts that are null, empty or have no letters are dropped. Unlabelled rows are classified like
    any other, and duplicate rows are kept or dropped together. If there are no labels at all,
    every text containing a letter is kept.
    """
    use_small_batches(spark)
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    `n_chars` is recomputed. Null and empty texts are kept, and rows without a source form their
    own group. Duplicate texts count as one page, so they reach the next stage to be deduplicated.
    """
    cleaned_df = BoilerplateRule(count_copies=False).keep_content(docs)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by 80% five-word shingle overlap.

    Null texts and texts without words form their own clusters. Duplicate rows are reduced to one.
    Null ids sort last, and ties on id are broken by the text's hash.
    """
    use_small_batches(spark)
    return NearDuplicates(docs).survivors()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Rows with the same id, null included, are kept or dropped
    together.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that they decode back to the original.

    Returns one row per input row; null or empty texts have no ids. Extra columns are dropped.
    """
    use_small_batches(spark)
    encoded_df = load_codec(tokenizer_file(PIECE_MODEL)).tokenise(docs)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, leaving their output in the shared work folder."""
    work_dir = new_work_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
