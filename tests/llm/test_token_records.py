"""Test token IDs against the tokenizers library and check that records round-trip exactly."""

import json
import pickle
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsloom.llm import token_ids
from newsloom.llm.framing import TokenSequence, crc32c, frame, read_record
from newsloom.llm.queries import BYTE_TOKENIZER, token_records, tokenizer_file
from newsloom.llm.records import RecordFiles, to_arrow_uri, pack_ids, unpack_ids
from newsloom.llm.token_ids import IdEncoder
from newsloom.session import create_dataframe
from tests.llm.support import EDGE_CASE_ROWS
from tests.support.frames import assert_same_rows, collect_rows, read_table_rows

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x1c\x85\xa0\u1680\u2003\u3000'.1é七",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return IdEncoder.load(tokenizer_file(BYTE_TOKENIZER), end_id=0)


def encode_to_ids(encoder, texts):
    packed = encoder.encode_texts(pa.array(texts)).to_pylist()
    return [np.frombuffer(ids, f"<u{encoder.id_bytes}").tolist() for ids in packed]


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_splitting_texts_preserves_ids(encoder, library, texts):
    assert encode_to_ids(encoder, texts) == [
        [*reference_encode(library, text), 0] for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \t\n\v\f\r\x1f\xa0's.1é", max_size=12), min_size=1))
def test_splitting_on_any_whitespace_preserves_ids(encoder, library, texts):
    assert encode_to_ids(encoder, texts) == [
        [*reference_encode(library, text), 0] for text in texts
    ]


def test_lines_are_batched_in_one_tokenizer_call_and_cached_across_tasks(
    library, monkeypatch
):
    pickled_encoder = pickle.dumps(IdEncoder.load(tokenizer_file(BYTE_TOKENIZER)))
    calls, original = [], IdEncoder._ids
    monkeypatch.setattr(
        IdEncoder, "_ids", lambda self, text: calls.append(text) or original(self, text)
    )
    text = "Rain\nthen hail\nand\tsnow"
    for _ in range(2):
        assert encode_to_ids(pickle.loads(pickled_encoder), [text]) == [
            reference_encode(library, text)
        ]
    assert list(filter(None, calls)) == [text.encode()]


def test_full_cache_and_slot_collisions_preserve_ids(library, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 256)
    encoder = IdEncoder.load(tokenizer_file(BYTE_TOKENIZER))
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcé", k=rng.choice([1, 3, 20, 70]))) for _ in range(60)
    ]
    for n_words in [1, 3, 5, 2, 40] * 40:
        text = " ".join(rng.choices(words, k=n_words))
        assert encode_to_ids(encoder, [text]) == [reference_encode(library, text)]


def test_other_tokenizers_encode_without_splitting_or_truncation():
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "Rain, then more rain."
    expected = reference_encode(tokenizer, text)
    tokenizer.enable_truncation(2)
    assert encode_to_ids(IdEncoder(tokenizer.to_str(), end_id=70_000), [text]) == [
        [*expected, 70_000]
    ]


def test_crc32c_matches_reference():
    assert crc32c(b"123456789") == 0xE3069283
    for n_bytes in (0, 1, 3, 4, 511, 512, 514, 1_600):
        data = random.Random(n_bytes).randbytes(n_bytes)
        assert crc32c(data) == reference_crc(data)


def test_crc32c_matches_reference_across_block_boundaries():
    for n_bytes in (1_023, 1_024, 1_025, 1_027, 1_028, 2_048, 3_300):
        data = random.Random(n_bytes).randbytes(n_bytes)
        assert crc32c(data) == reference_crc(data)


def test_record_binary_layout():
    def pack_masked_crc(data):
        crc = reference_crc(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -7, 1, 2, 5, 65_535)
    record = frame(TokenSequence(-7, 2, payload[-4:]))
    assert record == length + pack_masked_crc(length) + payload + pack_masked_crc(
        payload
    )


@pytest.fixture
def written(spark, tmp_path):
    """Return record files and their sequences, including doc IDs that would collide as doubles."""
    rng = random.Random(0)
    doc_ids = [*range(-40, 40), *range(2**60, 2**60 + 20)]
    sequences = {
        i: [rng.randrange(2**32) for _ in range(rng.randrange(9))] for i in doc_ids
    }
    df = create_dataframe(
        spark, sequences.items(), "doc_id long, ids array<long>"
    ).repartition(3)
    records = RecordFiles(str(tmp_path / "records here"))
    records.write(df.withColumn("packed_ids", pack_ids("ids", 4)), 4, n_shards=6)
    return records, sequences


def test_records_are_sorted_by_id_and_match_index_offsets(spark, written):
    records, sequences = written
    index = {row.doc_id: row for row in records.index(spark).collect()}
    actual = []
    for path in sorted(Path(records.folder, "records").iterdir()):
        with path.open("rb") as file:
            while (offset := file.tell()) < path.stat().st_size:
                sequence = read_record(file)
                entry = index[sequence.doc_id]
                assert entry[:3] == (int(path.stem), offset, file.tell() - offset)
                assert entry.start == sum(len(ids) for _, ids in actual)
                actual.append((sequence.doc_id, sequence.ids().tolist()))
    assert (
        actual == list(sequences.items())
        and len({row.shard for row in index.values()}) >= 5
    )


def test_shuffled_reads_return_each_record_once(spark, written):
    records, sequences = written

    def read(seed):
        df = records.read(spark, seed).select("doc_id", unpack_ids("packed_ids"))
        return list(map(tuple, df.collect()))

    in_order, shuffled = read(None), read(1)
    assert in_order == sorted(shuffled) == list(sequences.items())
    assert in_order != shuffled == read(1) != read(2)


def test_task_retry_after_partial_write_produces_identical_output(
    spark, written, tmp_path, monkeypatch
):
    def flaky_frame(sequence):
        if TaskContext.get().attemptNumber() == 0 and sequence.doc_id % 7 == 6:
            raise RuntimeError("a failure made up for the test")
        return frame(sequence)

    def write_and_read_bytes(name):
        RecordFiles(str(tmp_path / name)).write(written[0].read(spark), 4, n_shards=3)
        shards = sorted((tmp_path / name).glob("records/*.tfrecord"))
        return b"".join(path.read_bytes() for path in shards)

    baseline = write_and_read_bytes("calm")
    monkeypatch.setattr("newsloom.llm.records.frame", flaky_frame)
    assert write_and_read_bytes("shaken") == baseline and any(
        tmp_path.glob("shaken/records/_attempt-*")
    )
    assert_same_rows(
        RecordFiles(str(tmp_path / "shaken")).read(spark), written[0].read(spark)
    )


def test_detects_corruption_and_rejects_overwrite(spark, written):
    records, _ = written
    with pytest.raises(FileExistsError):
        records.write(records.read(spark), 4)
    # Simulate corruption: a bit flip in a length field, one in a payload, and a truncated file.
    path = Path(records.folder, records.shard_path(0))
    valid = path.read_bytes()
    for corrupted in (
        *(valid[:i] + bytes([valid[i] ^ 1]) + valid[i + 1 :] for i in (6, 13)),
        valid[:-1],
    ):
        path.write_bytes(corrupted)
        with pytest.raises(PySparkException, match="cut short or fails its checksum"):
            records.read(spark).collect()


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_shards_and_index_share_directory_for_any_path_format(spark, tmp_path, scheme):
    folder = tmp_path / "año #1 at 50%20"
    df = create_dataframe(spark, [(7, bytes(4))], "doc_id long, packed_ids binary")
    records = RecordFiles(f"{scheme}{folder}")
    records.write(df, 4, n_shards=1)
    assert sorted(path.name for path in folder.iterdir()) == ["index", "records"]
    assert records.read(spark).collect() == [(7, 0, bytes(4))]


def test_converts_remote_paths_to_arrow_uris():
    # The host and bucket names are fictitious.
    assert to_arrow_uri("s3a://corpus/run 1") == "s3://corpus/run%201"
    assert (
        to_arrow_uri("hdfs://names.example:8020/ids") == "hdfs://names.example:8020/ids"
    )


def test_edge_case_rows(spark, encoder, library, odd_docs, no_docs, tmp_path):
    def round_trip(docs, name, packed_ids=encoder.packed_ids("text")):
        records = RecordFiles(f"file:{tmp_path}/{name}")
        records.write(docs.withColumn("packed_ids", packed_ids), encoder.id_bytes)
        return collect_rows(
            records.read(spark).select("doc_id", unpack_ids("packed_ids").alias("ids"))
        )

    rows = round_trip(odd_docs, "odd")
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        -(2**62),
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        8,
    ]
    assert_same_rows(
        rows,
        [
            dict(doc_id=r[0], ids=[*reference_encode(library, r[1]), 0])
            for r in EDGE_CASE_ROWS
        ],
    )
    assert round_trip(no_docs, "none") == []
    assert not any(
        row["ids"] for row in round_trip(odd_docs, "null", F.lit(None).cast("binary"))
    )


def test_token_records(spark, library, sample_dir):
    expected, start = [], 0
    for document in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_encode(library, document["text"]), 0], "<u4")
        metadata = dict(start=start, n_tokens=len(ids), ids_crc32=zlib.crc32(ids))
        expected.append(dict(doc_id=document["doc_id"], **metadata))
        start += len(ids)
    assert_same_rows(token_records(spark, sample_dir), expected)
