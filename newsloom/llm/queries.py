"""Queries that run each operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.expressions import unpack
from newsloom.llm.boilerplate import BoilerplateRule
from newsloom.llm.decontamination import contamination
from newsloom.llm.documents import (
    assign_fold,
    read_benchmark,
    read_documents,
    read_labels,
)
from newsloom.llm.importance import ImportanceModel, select_target_corpus, resample
from newsloom.llm.language import LanguageModel
from newsloom.llm.near_duplicates import NearDuplicates
from newsloom.llm.phrase_index import PhraseIndex
from newsloom.llm.pieces import load_codec
from newsloom.llm.records import RecordFiles
from newsloom.llm.secret_scan import SecretScanner, format_spans
from newsloom.llm.shingles import Similarity
from newsloom.llm.suffix_tree import SuffixTreeModel
from newsloom.llm.token_ids import IdEncoder
from newsloom.session import new_work_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
HELD_OUT_FOLD = 2


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a file in `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError("pass a folder of tokenizers or set TOKENIZER_DIR")
    return os.path.join(base_dir, filename)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether the text round-trips."""
    codec = load_codec(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = codec.tokenise(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and flag a 50% importance sample."""
    docs = read_documents(spark, data_dir)
    model = ImportanceModel.fit(
        select_target_corpus(docs, read_labels(spark, data_dir)), docs
    )
    return resample(
        model.weigh(docs).select("doc_id", "log_weight", "score", "like_target"), 0.5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    index = PhraseIndex.build(read_documents(spark, data_dir))
    joined_item_ids = F.array_join(
        F.sort_array(F.col("items").cast("array<string>")), ","
    )
    return contamination(index, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected secrets per document, with counts and a digest of known-pattern matches."""
    detected_spans = unpack(F.struct(SecretScanner().spans("text").alias("found")))

    def filter_spans(*kinds: str):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = "assign", "access", "hex"
    scanned = read_documents(spark, data_dir).select("doc_id", detected_spans)
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with one of four folds held out."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold(4) == HELD_OUT_FOLD
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 2% of a source's documents."""
    stripped = BoilerplateRule().strip(read_documents(spark, data_dir))
    return stripped.select("doc_id", "source", "text", "n_dropped_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    similarity = Similarity(n_words=3, threshold=0.85)
    return NearDuplicates(read_documents(spark, data_dir), similarity).components()


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability using a suffix tree fit on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(7) == HELD_OUT_FOLD
    model = SuffixTreeModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids as a record, then read back token offsets and checksums."""
    encoder = IdEncoder.load(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), end_id=0)
    docs = read_documents(spark, data_dir).withColumn(
        "packed_ids", encoder.packed_ids("text")
    )
    records = RecordFiles(new_work_path(spark, "token-records"))
    records.write(docs, encoder.id_bytes)
    return records.read(spark).selectExpr(
        "doc_id",
        "start",
        "length(packed_ids) DIV 4 AS n_tokens",
        "crc32(packed_ids) AS ids_crc32",
    )
