"""The secret scan against Python's matching. All keys and passwords are made up for the test."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from newsloom.llm.queries import secret_spans
from newsloom.llm.secret_scan import (
    ASSIGNMENT,
    CHARACTER_CLASSES,
    SECRET_KINDS,
    SecretScanner,
    format_spans,
)
from tests.llm.support import LONG_TEXT, assert_rows_preserved, computed
from tests.support.checks import align_rows_to_items
from tests.support.frames import get_executed_plan, collect_rows, read_table_rows

HIGH_ENTROPY_TOKEN = "q7Zp2LxV9tKb4WmR8sYd3HgN6cJf"


def reference_pattern_matches(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT, text, re.ASCII)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return {(kind, *match.span()) for kind, match in matches}


def reference_high_diversity_spans(text):
    """Yield high-entropy spans, recomputing the character counts for every window."""
    mask = [" "] * len(text)
    for charset in CHARACTER_CLASSES:
        for start in range(len(text) - charset.window + 1):
            counts = Counter(text[start : start + charset.window])
            entropy = -sum(
                n / charset.window * math.log2(n / charset.window)
                for n in counts.values()
            )
            if counts.keys() <= set(charset.alphabet) and entropy >= charset.min_bits:
                mask[start : start + charset.window] = "x" * charset.window
    yield from (("entropy", *run.span()) for run in re.finditer("x+", "".join(mask)))


def listed(spans):
    ordered = sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )
    return ",".join(":".join(map(str, span)) for span in ordered)


def scan_secret_spans(spark, texts, scanner=SecretScanner()):
    return computed(spark, texts, format_spans(scanner.spans("text")))


def test_spans_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    literals = [
        *"Token API_KEY apikey secret ſecret AKIA = 😀".split(),
        " : ",
        '"',
        " ",
        "a" * 25,
    ]
    letters = string.ascii_letters
    uppercase = string.ascii_uppercase
    alphabets = "0123456789abcdef", f"{uppercase}2345", f"{letters}+/-_.01"

    def make_fragment():
        noise = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(8, 45)))
        return noise if rng.random() < 0.3 else rng.choice(literals)

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(40))) for _ in range(150)
    ]
    expected = [
        reference_pattern_matches(text) | set(reference_high_diversity_spans(text))
        for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == set(SECRET_KINDS)
    assert scan_secret_spans(spark, texts, SecretScanner(allow_list=())) == list(
        map(listed, expected)
    )


def test_known_secret_formats(spark):
    cases = {
        "😀 PassWd' = 'hunter2hunter2'": "assign:2:27",
        "token=secret = hunter2hunter2": "",
        "AKIA" + "A" * 13: "",
        "xAKIA" + "A" * 14: "access:1:19",
        "token:" + "a" * 16: "assign:0:22,hex:6:22",
    }
    assert scan_secret_spans(spark, cases) == list(cases.values())


def test_detects_secret_in_long_low_entropy_string(spark):
    text = "z" * 200 + HIGH_ENTROPY_TOKEN + "z" * 200
    (spans,) = computed(spark, [text], SecretScanner().spans("text"))
    assert [
        (s["kind"], 190 < s["start"] <= 200, 228 <= s["end"] < 238) for s in spans
    ] == [("entropy", True, True)]


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        (string.ascii_letters + string.digits + "+/", (20, 21, 22, 23)),
        (string.ascii_lowercase + string.digits, (20, 24, 32, 40)),
    ],
    ids=["base64", "lower_case"],
)
def test_detects_short_and_lowercase_keys(spark, alphabet, lengths):
    rng = random.Random(2)
    # These keys are synthetic test data.
    keys = ["".join(rng.choices(alphabet, k=length)) for length in lengths * 100]
    assert sum(
        "entropy" in spans for spans in scan_secret_spans(spark, keys)
    ) >= 0.95 * len(keys)


def test_allow_list_suppresses_only_entropy_spans(spark):
    false_positives = [
        string.ascii_lowercase,
        "90817263544536271809",
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "src/QuickBrownFoxJumpsOverLazyDog_2",
    ]
    unsuppressed = scan_secret_spans(
        spark, false_positives, SecretScanner(allow_list=())
    )
    assert all("entropy" in spans for spans in unsuppressed)
    expected = ["", "hex:0:20", "", "", "", "entropy:0:28"]
    assert scan_secret_spans(spark, [*false_positives, HIGH_ENTROPY_TOKEN]) == expected


def test_long_texts_are_fully_scanned(spark):
    texts = [f"{LONG_TEXT} {'a' * 16}", f"{'b' * 16} " * 20_000]
    assert scan_secret_spans(spark, texts) == [
        listed(reference_pattern_matches(text)) for text in texts
    ]
    assert scan_secret_spans(spark, ["ab_" * 30_000, HIGH_ENTROPY_TOKEN * 1_000]) == [
        "",
        "entropy:0:28000",
    ]


def test_edge_case_rows(odd_docs, no_docs):
    spans = SecretScanner().spans("text")
    result = odd_docs.withColumn("spans", spans)
    assert_rows_preserved(result)
    assert all(row["spans"] == [] for row in collect_rows(result))
    assert no_docs.select(spans).isEmpty()


def test_secret_spans(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    result = secret_spans(spark, sample_dir)
    assert "Python" not in get_executed_plan(result)
    rows = align_rows_to_items(documents, collect_rows(result))
    for document, row in zip(documents, rows):
        base_spans = reference_pattern_matches(document["text"])
        assert (
            row["base_sha256"]
            == hashlib.sha256(listed(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in base_spans)
            for kind in SECRET_KINDS[:3]
        )
        assert re.sub("entropy[:0-9]+,?", "", row["spans"]).strip(",") == listed(
            base_spans
        )
        assert bool(row["spans"]) == bool(base_spans)
    assert any("entropy" in row["spans"] for row in rows)
