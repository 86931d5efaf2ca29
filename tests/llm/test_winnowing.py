"""Test winnowing against a brute-force window scan and verify its match guarantee."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsloom.llm import winnowing
from newsloom.llm.winnowing import Winnowing, digest, jaccard_similarity, window_minima
from tests.llm.support import (
    LONG_TEXT,
    assert_rows_preserved,
    computed,
    make_corpus,
    make_random_text,
    values_by_id,
)
from tests.support.frames import collect_rows


def rightmost_minima(hashes, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    return sorted(
        {min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows}
    )


@given(st.lists(st.integers(-3, 3), min_size=9, max_size=60), st.integers(1, 9))
def test_selects_rightmost_minimum_per_window(hashes, window_size):
    assert window_minima(np.array(hashes), window_size).tolist() == rightmost_minima(
        hashes, window_size
    )


@given(st.text("ab😀\x00", min_size=4, max_size=40))
def test_rolling_hash_matches_individual_kgram_hashes(text):
    winnower = Winnowing(k=4)
    kgrams = [text[pos : pos + 4] for pos in range(len(text) - 3)]
    hashes = winnower.gram_hashes(text).tolist()
    assert hashes == [winnower.gram_hashes(kgram).item() for kgram in kgrams]
    assert len(set(hashes)) == len(set(kgrams))


@given(
    st.lists(st.text("abc", max_size=30), min_size=4, max_size=4),
    st.text("abc", min_size=11),
)
def test_passage_of_guaranteed_length_matches_at_same_relative_offset(padding, passage):
    winnower = Winnowing(k=5, window=7)

    def fingerprint_passage(prefix, suffix):
        selected = zip(
            *winnower.winnow(prefix + passage[: winnower.guarantee] + suffix)
        )
        return {
            (value, pos - len(prefix))
            for value, pos in selected
            if 0 <= pos - len(prefix) < 7
        }

    assert fingerprint_passage(*padding[:2]) & fingerprint_passage(*padding[2:])


@pytest.mark.parametrize("text", [make_random_text(400, 1), "a" * 700, "ab" * 350])
def test_chunking_long_text_preserves_fingerprint(text, monkeypatch):
    hashes = Winnowing().gram_hashes(text)
    monkeypatch.setattr(winnowing, "WINDOWS_PER_STEP", 17)
    selected_hashes, positions = Winnowing().winnow(text)
    assert positions.tolist() == rightmost_minima(hashes, 31)
    assert selected_hashes.tolist() == hashes[positions].tolist()


def test_similarity_reflects_text_overlap(spark):
    winnower = Winnowing()
    shared_text = make_random_text(500, 1)
    full_text = f"{shared_text} {make_random_text(500, 2)}"
    texts = [
        full_text,
        f"{shared_text} {make_random_text(500, 3)}",
        make_random_text(1_000, 4),
        None,
    ]
    result = winnower.compare(
        make_corpus(spark, texts).withColumn("whole", F.lit(full_text)), "whole"
    )
    assert values_by_id(result, "whole_likeness") == pytest.approx(
        [1, 1 / 3, 0, 0], abs=0.04
    )
    fingerprint = winnower.fingerprint("text")
    assert computed(
        spark, [None, ""], jaccard_similarity(fingerprint, fingerprint)
    ) == [1, 1]
    digests = computed(
        spark, [LONG_TEXT, LONG_TEXT, f"{LONG_TEXT} {shared_text}"], digest(fingerprint)
    )
    assert digests[0] == digests[1] != digests[2]


def test_reused_passage_is_attributed_to_first_document(spark, little_fits):
    unique_prefixes = [
        make_random_text(20 + i, i + 1) + chr(0x4E00 + i) for i in range(30)
    ]
    texts = [
        prefix + make_random_text(60, 0) * (i % 3 == 1)
        for i, prefix in enumerate(unique_prefixes)
    ]
    rows = collect_rows(Winnowing().reused_passages(make_corpus(spark, texts)))
    assert {(row["doc_id"], row["source_id"]) for row in rows} == {
        (i, 1) for i in range(4, 30, 3)
    }
    for doc_id, pos, _, source_pos in (row.values() for row in rows):
        assert texts[doc_id][pos : pos + 20] == texts[1][source_pos : source_pos + 20]


def test_edge_case_rows(odd_docs, no_docs):
    winnower = Winnowing()
    result = odd_docs.withColumn("kept", winnower.fingerprint("text"))
    assert_rows_preserved(result)
    positions = {row["text"]: row["kept"]["positions"] for row in collect_rows(result)}
    assert (positions[None], positions[""], positions["x"]) == ([], [], [0])
    assert positions[LONG_TEXT][-1] >= len(LONG_TEXT) - winnower.guarantee
    assert winnower.reused_passages(odd_docs.filter("length(text) < 100")).isEmpty()
    assert winnower.reused_passages(no_docs).isEmpty()
