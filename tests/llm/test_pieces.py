"""Test the compiled transducers against the SentencePiece library."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from newsloom.llm.pieces import load_codec
from newsloom.llm.queries import PIECE_MODEL, piece_encodings, tokenizer_file
from newsloom.session import create_dataframe
from tests.llm.support import assert_rows_preserved, values_by_id
from tests.support.checks import align_rows_to_items
from tests.support.frames import collect_rows, read_table_rows

FRAGMENTS = st.sampled_from([*" ▁a=\né", "   ", "the", "ing", "aa", "--", ");\r"])
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4), max_size=25).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def codec():
    return load_codec(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def make_random_model(
    path, model_type, seed, add_prefix=True, squeeze=False, rule_name=None
):
    """Build a model with random pieces and scores: many ties for BPE, none for unigram."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type = model_type
    if rule_name:
        spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        model.normalizer_spec.MergeFromString(spec)
    model.normalizer_spec.add_dummy_prefix = add_prefix
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    model.normalizer_spec.escape_whitespaces = True
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    for piece in [*"ab▁", *rng.sample(ngrams, 70)]:
        n_scores = 6 if model_type == TrainerSpec.BPE else 2**13
        model.pieces.add(piece=piece, score=-1 - rng.randrange(n_scores) / 2**9)
    path.write_bytes(model.SerializeToString())
    return load_codec(str(path)), SentencePieceProcessor(model_file=str(path))


def make_random_strings(alphabet):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(400)]


@settings(deadline=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode_lists(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encodes_long_runs_without_split_points(codec, library):
    texts = [" " * 3_001 + "x", "a" * 5_000, "=-" * 999]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("add_prefix", [True, False])
@pytest.mark.parametrize("squeeze", [True, False])
def test_bpe_handles_any_merge_order_and_whitespace_options(
    tmp_path, seed, add_prefix, squeeze
):
    codec, library = make_random_model(
        tmp_path / "m", TrainerSpec.BPE, seed, add_prefix, squeeze
    )
    texts = make_random_strings("aaabbb  ?")
    assert codec.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


def test_normalisation_rules(tmp_path):
    codec, library = make_random_model(
        tmp_path / "m", TrainerSpec.BPE, 1, True, True, "nmt_nfkc"
    )
    texts = make_random_strings("abａｂ \t\n\xa0\u0301ª")
    assert codec.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_returns_maximum_likelihood_segmentation(tmp_path):
    codec, library = make_random_model(tmp_path / "m", TrainerSpec.UNIGRAM, 1)
    texts = make_random_strings("aaabbb  ?")
    encoded = codec.encode_texts(pa.array(texts)).to_pylist()
    for actual, expected in zip(encoded, library.encode(texts)):
        assert library.decode(actual) == library.decode(expected)
        assert sum(map(library.get_score, actual)) == sum(
            map(library.get_score, expected)
        )


def test_edge_case_rows(spark, codec, library, odd_docs, no_docs):
    result = codec.tokenise(odd_docs)
    assert_rows_preserved(result)
    for row in collect_rows(result):
        assert row["ids"] == library.encode(row["text"] or "") and row["round_trip"]
    assert codec.tokenise(no_docs).isEmpty()
    id_lists = enumerate([None, [], library.encode("a 😀"), [None, -5, 10**6]])
    id_lists = create_dataframe(spark, id_lists, "doc_id long, ids array<int>")
    decoded = values_by_id(id_lists.withColumn("text", codec.decode("ids")), "text")
    assert decoded == ["", "", "a 😀", " ⁇ " * 3]


def test_piece_encodings(spark, library, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    rows = align_rows_to_items(
        documents, collect_rows(piece_encodings(spark, sample_dir))
    )
    assert [row["ids"] for row in rows] == library.encode(
        [row["text"] for row in documents]
    )
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)
