"""Detect credentials in text by pattern and entropy, using row-level expressions in the JVM."""

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind, nested_literal
from newsloom.llm.documents import null_to_empty

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "entropy")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0123456789abcdef]{16,}"

# Known false positives: strings that look random but are not secrets.
ALLOW_LIST = (
    r"^[0-9/_+=-]+$",  # numbers and dates
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes of public files
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefghij|0123456789",  # alphabets
    r"^(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]++(?![A-Za-z])|[/_=-])++$",  # names, paths
)
# Fixed-point scale for entropy sums, so that rounding errors do not accumulate.
_UNITS_PER_BIT = 2**24
_SPAN_TYPE = "struct<start: int, end: int>"
_MERGE_STATE_TYPE = f"struct<closed: array<{_SPAN_TYPE}>, open: {_SPAN_TYPE}>"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet in which `window` consecutive characters are flagged at entropy >= `min_bits`."""

    alphabet: str
    window: int
    min_bits: float


# Each threshold is slightly below the typical entropy of a random window over that alphabet.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 20, 3.55),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.8),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.05),
)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner for known secret formats and high-entropy substrings.

    An entropy candidate is a maximal run of characters from any class. Candidates that match an
    allow-list pattern produce no `entropy` span. The other kinds are never suppressed.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column | str) -> Column:
        """Return an array of `(kind, start, end)` spans, sorted by start and then kind.

        Offsets are in code points, end exclusive. Spans of different kinds may overlap. Each text
        is scanned in full and independently, so IDs, duplicate rows and other columns have no
        effect. Null or empty text yields an empty array.
        """
        text = null_to_empty(text)
        assignments = F.filter(
            matches(text, ASSIGNMENT),
            lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2))
            >= MIN_ASSIGNED_LENGTH,
        )
        spans_by_kind = (
            assignments,
            matches(text, ACCESS_KEY),
            matches(text, HEX_RUN),
            self._varied(text),
        )
        sorted_spans = F.sort_array(
            F.concat(*map(_tag_with_kind, spans_by_kind, range(len(SECRET_KINDS))))
        )
        kind_names = nested_literal(list(SECRET_KINDS), "array<string>")
        return F.transform(
            sorted_spans,
            lambda s: _named_struct(
                kind=kind_names[s["kind"]], start=s["start"], end=s["end"]
            ),
        )

    def _varied(self, text: Column) -> Column:
        all_chars = "".join(
            sorted(
                {char for char_class in self.classes for char in char_class.alphabet}
            )
        )
        min_window = min(char_class.window for char_class in self.classes)
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )
        candidates = F.filter(
            matches(text, _run_pattern(all_chars, min_window)),
            lambda m: ~m["value"].rlike(allow_pattern),
        )

        def scan_candidate(candidate: Column, char_class: CharacterClass) -> Column:
            runs = matches(
                candidate["value"], _run_pattern(char_class.alphabet, char_class.window)
            )
            return _flat_map(
                runs,
                lambda r: high_entropy_spans(
                    r["value"], candidate["start"] + r["start"], char_class
                ),
            )

        return _flat_map(
            candidates,
            lambda c: _merge_spans(
                F.concat(*(scan_candidate(c, k) for k in self.classes))
            ),
        )


def high_entropy_spans(
    run: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Return `(start, end)` spans of the sliding windows that meet the class's entropy threshold.

    Overlapping or adjacent windows are merged. For character counts `c` in a window of width `w`,
    the Shannon entropy is `log2(w) - sum(c * log2(c)) / w`. Each step of the window changes two
    counts, so only two terms of the sum need updating.
    """
    width = char_class.window
    terms = [round(_UNITS_PER_BIT * c * math.log2(max(c, 1))) for c in range(width + 1)]
    deltas = nested_literal(
        [after - before for before, after in zip(terms, terms[1:])], "array<long>"
    )
    max_total = round(_UNITS_PER_BIT * width * (math.log2(width) - char_class.min_bits))

    def scan(codes: Column) -> Column:
        def slide_window(state: Column, pos: Column) -> Column:
            entering = codes[pos]
            leaving = F.coalesce(F.get(codes, pos - width), F.lit(-1))
            n_entering = state["counts"][entering] - (entering == leaving).cast("int")
            decrement = F.coalesce(
                F.get(deltas, F.get(state["counts"], leaving) - 1), F.lit(0)
            )
            total = state["total"] + deltas[n_entering] - decrement
            counts = F.transform(
                state["counts"],
                lambda n, code: n
                + (code == entering).cast("int")
                - (code == leaving).cast("int"),
            )
            window = _named_struct(start=offset + pos - width + 1, end=offset + pos + 1)
            is_high_entropy = (pos >= width - 1) & (total <= max_total)
            merge_state = F.when(
                is_high_entropy, _merge_window(state["stretches"], window)
            )
            merge_state = merge_state.otherwise(state["stretches"])
            return _named_struct(counts=counts, total=total, stretches=merge_state)

        empty = {
            "counts": [0] * len(char_class.alphabet),
            "total": 0,
            "stretches": {"closed": []},
        }
        initial = nested_literal(
            empty,
            f"struct<counts: array<int>, total: long, stretches: {_MERGE_STATE_TYPE}>",
        )
        positions = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(
            positions,
            initial,
            slide_window,
            lambda state: _finalise_spans(state["stretches"]),
        )

    alphabet = F.lit(char_class.alphabet)
    return bind(
        F.transform(F.split(run, ""), lambda char: F.position(char, alphabet) - 1), scan
    )


def matches(text: Column, pattern: str) -> Column:
    """Return `(start, end, value)` for each leftmost, non-overlapping match of a pattern.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        )
        lengths = F.zip_with(
            gaps.otherwise(values), values, lambda g, m: F.length(g) + F.length(m)
        )
        return F.zip_with(
            values,
            _prefix_sums(lengths, F.size(values)),
            lambda value, end: _named_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _prefix_sums(values: Column, n_values: Column) -> Column:
    """Compute prefix sums in log2(n) passes. Appending one at a time would copy the array n times."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    last_step = F.length(F.bin(n_values)) - 1
    return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)


def _merge_window(stretches: Column, window: Column) -> Column:
    current = stretches["open"]
    extended = _named_struct(
        start=current["start"], end=F.greatest(current["end"], window["end"])
    )
    return F.when(
        window["start"] <= current["end"],
        _named_struct(closed=stretches["closed"], open=extended),
    ).otherwise(_named_struct(closed=_finalise_spans(stretches), open=window))


def _finalise_spans(stretches: Column) -> Column:
    closed = stretches["closed"]
    current = stretches["open"]
    return F.when(current.isNull(), closed).otherwise(
        F.concat(closed, F.array(current))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, so a key found by several classes is reported once."""
    initial = nested_literal({"closed": []}, _MERGE_STATE_TYPE)
    return F.aggregate(F.sort_array(spans), initial, _merge_window, _finalise_spans)


def _tag_with_kind(spans: Column, kind: int) -> Column:
    return F.transform(
        spans, lambda s: _named_struct(start=s["start"], kind=F.lit(kind), end=s["end"])
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _flat_map(array: Column, func) -> Column:
    return F.flatten(F.transform(array, func))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
