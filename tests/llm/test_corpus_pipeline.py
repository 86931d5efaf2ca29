"""Tests that each corpus pipeline stage drops exactly the expected documents."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from newsloom.llm.documents import DOCUMENT
from newsloom.llm.queries import PIECE_MODEL, tokenizer_file
from newsloom.session import create_dataframe, materialise
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_WITH_LETTERS,
    assert_rows_preserved,
    make_random_text,
    values_by_id,
)
from tests.support.frames import collect_rows
from tests.test_retries import failing_once

BENCHMARK_TEXT = make_random_text(30, -1_000)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_dataframe(
        spark, [(1, BENCHMARK_TEXT.replace("w", "q"))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def decode_token_ids(df):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    return [(row["doc_id"], tokenizer.decode(row["ids"])) for row in collect_rows(df)]


def test_each_stage_drops_expected_docs_despite_task_retries(spark, folder):
    clean = {doc_id: make_random_text(120, doc_id) for doc_id in range(20)}
    dropped_by_stage = {
        "language_id": {100: None, 101: "12 + 34"},
        "line_dedup": {200: "Subscribe now"},
        "near_dedup": {300: clean[3], 301: f"{clean[4]} one more word"},
        "decontamination": {
            400: f"{make_random_text(50, 400)} {BENCHMARK_TEXT.replace('w', 'Q')[:90]}"
        },
    }
    texts = {doc_id: f"Subscribe now\n{text}" for doc_id, text in clean.items()}
    texts |= {
        doc_id: text
        for cases in dropped_by_stage.values()
        for doc_id, text in cases.items()
    }
    rows = [
        (doc_id, text, "en", "site", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = create_dataframe(spark, rows, DOCUMENT)
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialise(stage(spark, failing_once(docs), folder))
        remaining_ids -= dropped_by_stage[name].keys()
        assert docs.dtypes == input_docs.dtypes
        assert values_by_id(docs.filter("n_chars = length(text)"), "doc_id") == sorted(
            remaining_ids
        )
    assert (
        dict(decode_token_ids(corpus_pipeline.encode_pieces(spark, docs, folder)))
        == clean
    )


def test_same_source_duplicates_keep_one_copy_with_body_intact(spark, folder):
    bodies = [
        f"{make_random_text(40, doc_id)}\n{make_random_text(40, 100 + doc_id)}"
        for doc_id in range(10)
    ]
    texts = [*(f"Menu\n{body}" for body in bodies + bodies[:1] * 5), "Menu"]
    rows = [
        (doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    docs = create_dataframe(spark, rows, DOCUMENT)
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialise(stage(spark, docs, folder))
    assert values_by_id(docs, "text") == bodies


def test_preserves_extra_columns_with_colliding_names(spark, folder, odd_docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd_docs = materialise(stage(spark, odd_docs, folder))
    assert_rows_preserved(
        odd_docs, {(*row[:4], len(row[1])) for row in EDGE_CASE_ROWS_WITH_LETTERS}
    )


def test_drops_duplicate_and_contaminated_docs_above_broadcast_limit(
    spark, folder, little_fits
):
    clean = [(doc_id, make_random_text(40, doc_id)) for doc_id in range(60)]
    duplicates = [*((100 + doc_id, text) for doc_id, text in clean[:20]), clean[30]]
    contaminated = [
        (i, f"{make_random_text(40, i)} {BENCHMARK_TEXT.replace('w', 'q')}")
        for i in range(200, 240)
    ]
    docs = create_dataframe(
        spark,
        [*clean, *duplicates, *contaminated, (None, None)],
        "doc_id long, text string",
    )
    for stage in (
        corpus_pipeline.remove_near_duplicates,
        corpus_pipeline.remove_benchmark_leaks,
    ):
        docs = materialise(stage(spark, docs, folder))
    assert docs.orderBy("doc_id").collect() == [(None, None), *clean]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_run(spark, folder, rows):
    create_dataframe(spark, rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    actual = decode_token_ids(corpus_pipeline.run(spark, folder))
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        row[:2] for row in rows if row in EDGE_CASE_ROWS_WITH_LETTERS
    }
