"""Encode texts as packed token ids using a `tokenizers` tokenizer file."""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from newsloom.llm.batches import (
    WHITE_SPACE,
    as_binaries,
    as_bytes,
    byte_classes,
    map_texts,
    lengths_to_offsets,
    parent_row_indices,
    word_hashes,
)

MEMORY_BYTES = 32 * 2**20
MAX_REMEMBERED_BYTES = 64
PARTS_PER_CALL = 256

_LETTER, _SIGN, _SPACE, _CONTROL, _MAYBE_SPACE, _NO_SPACE = range(6)
# In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return _MAYBE_SPACE if byte in _SPACE_LEADS else _NO_SPACE
    if byte <= 32:
        return _SPACE if byte in WHITE_SPACE else _CONTROL
    return _LETTER if chr(byte).isalpha() else _SIGN


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class _TokenCache:
    """A direct-mapped cache of short text segments interleaved with their ids, reset when full.

    A segment's hash selects the slot that points to its entry. Lookups compare the bytes, so a
    segment evicted by a collision is simply encoded again.
    """

    def __init__(self):
        self._data = np.empty(MEMORY_BYTES, np.uint8)
        self._slots = np.zeros(MEMORY_BYTES // 8, np.int32)
        self._offsets = np.zeros(len(self._slots) + 1, np.int64)
        # Unused slots point to the first two entries: the empty segment and its ids.
        self._n_entries = 2

    def recall_or(
        self, encode: Callable[[pa.Array], pa.Array], segments: pa.Array
    ) -> pa.Array:
        """Return the packed ids of distinct segments, calling `encode` for cache misses."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.large_binary(), self._n_entries, buffers)
        slots = (word_hashes(segments) % np.uint64(len(self._slots))).view(np.int64)
        entry_indices = self._slots[slots]
        is_hit = pc.equal(entries.take(entry_indices), segments).to_numpy(
            zero_copy_only=False
        )
        misses = np.flatnonzero(~is_hit)
        new_segments = segments.take(misses)
        new_ids = encode(new_segments)
        order = np.arange(len(segments))
        order[misses] = len(segments) + np.arange(len(misses))
        packed = pa.concat_arrays([entries.take(entry_indices + 1), new_ids]).take(
            order
        )
        self._remember(slots[misses], new_segments, new_ids)
        return packed

    def _remember(self, slots: np.ndarray, segments: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(segments).to_numpy() <= MAX_REMEMBERED_BYTES
        )
        interleaved = np.stack([cacheable, len(segments) + cacheable], 1).ravel()
        data, offsets = as_bytes(pa.concat_arrays([segments, ids]).take(interleaved))
        next_entry = self._n_entries
        start = self._offsets[self._n_entries]
        if next_entry + len(offsets) > len(self._offsets) or start + len(data) > len(
            self._data
        ):
            self._slots[:], self._n_entries = 0, 2
            return
        self._data[start : start + len(data)] = data
        self._offsets[next_entry : next_entry + len(offsets)] = start + offsets
        self._slots[slots[cacheable]] = next_entry + 2 * np.arange(len(cacheable))
        self._n_entries += len(interleaved)


@lru_cache(maxsize=2)
def _get_token_cache(encoder_key: str) -> _TokenCache:
    """Return the cache shared by all per-task copies of an encoder in this process."""
    return _TokenCache()


@dataclass
class IdEncoder:
    """Produces the same ids as `tokenizers` does for the full text, without adding special tokens.

    The library spends most of its time on repeated words. For tokenizers that split like GPT-2,
    texts are therefore split at boundaries that no token spans, and each Python worker encodes
    only the segments missing from its cache. Other tokenizers receive each text unsplit.
    """

    definition: str
    end_id: int | None

    @classmethod
    def load(cls, tokenizer_file: str, end_id: int | None = None) -> "IdEncoder":
        """Load a tokenizer file, needed only on the driver. `end_id` is appended to every text."""
        return cls(Path(tokenizer_file).read_text("utf-8"), end_id)

    def __post_init__(self):
        self._key = uuid.uuid4().hex
        config = json.loads(self.definition)
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        self.id_bytes = 2 if max(*vocabulary.values(), self.end_id or 0) < 2**16 else 4
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.may_cut = _splits_like_gpt2(config, vocabulary)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self.added_tokens else token
            )

    def packed_ids(self, text: Column | str) -> Column:
        """Return token ids packed as little-endian integers of `id_bytes` bytes each.

        Null is treated as empty text. The file's truncation and padding settings are ignored.
        """
        return map_texts(text, self.encode_texts, "binary")

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts as packed token ids."""
        data, offsets = as_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        segments = as_binaries(data, boundaries).dictionary_encode()
        encoded = _get_token_cache(self._key).recall_or(
            self._encode, segments.dictionary
        )
        packed, id_offsets = as_bytes(encoded.take(segments.indices))
        sequences = as_binaries(
            packed, id_offsets[boundaries.searchsorted(offsets)]
        ).cast(pa.binary())
        eos_bytes = (
            b""
            if self.end_id is None
            else self.end_id.to_bytes(self.id_bytes, "little")
        )
        return pc.binary_join_element_wise(sequences, eos_bytes, b"")

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Find splits before a word's leading whitespace and between a letter and other ASCII."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            classes = byte_classes(data, _BYTE_CLASSES)
            current = classes[:-1]
            following = classes[1:]
            is_boundary = _word_boundary_mask(classes)
            # Trailing whitespace does not belong to the first word of the next text.
            is_boundary[offsets[1:] - 1] = False
            is_boundary[1:-1] |= (
                (current == _LETTER) & (following != _LETTER) & (following <= _CONTROL)
            )
            for token in self.added_tokens:
                has_token = pc.match_substring(texts, token).to_numpy(
                    zero_copy_only=False
                )
                if has_token.any():
                    is_boundary[:-1] &= ~has_token[parent_row_indices(offsets)]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Encode segments, one text per call so the library starts no threads alongside Spark's.

        A segment starting with whitespace and a word begins at a safe boundary, so it can be
        appended to any other. Token byte lengths then determine where each segment's ids end.
        """
        if not self.may_cut:
            return pa.array(
                [self._ids(seg).tobytes() for seg in segments.to_pylist()],
                segments.type,
            )
        data, offsets = as_bytes(segments)
        is_appended = _word_boundary_mask(byte_classes(data, _BYTE_CLASSES))[offsets]
        is_appended[:-1] &= np.diff(offsets) > 1
        is_appended[::PARTS_PER_CALL] = False
        texts = as_binaries(data, offsets[~is_appended]).to_pylist()
        ids = np.concatenate([self._ids(text) for text in texts or [b""]])
        id_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return as_binaries(ids, id_offsets)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, f"<u{self.id_bytes}")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _splits_like_gpt2(config: dict, vocabulary: Mapping[str, int]) -> bool:
    """Return whether the tokenizer uses GPT-2 pre-tokenization and preserves every input byte."""
    gpt2_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = "continuing_subword_prefix", "end_of_word_suffix", "dropout"
    return (
        gpt2_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["normalizer"]
        and not any(map(config["model"].get, unsupported_options))
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    )


def _word_boundary_mask(classes: np.ndarray) -> np.ndarray:
    """Flag ASCII whitespace followed by non-whitespace. The mask includes the end offset."""
    following = classes[1:]
    mask = np.zeros(len(classes) + 1, bool)
    mask[:-2] = (classes[:-1] == _SPACE) & (
        (following <= _SIGN) | (following == _NO_SPACE)
    )
    return mask
