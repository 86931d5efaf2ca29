"""SentencePiece encoding and decoding, using a model compiled to transducers."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from newsloom.llm.batches import (
    as_binaries,
    as_bytes,
    as_lists,
    map_texts,
    lengths_to_offsets,
)
from newsloom.llm.transducer import (
    NO_PIECE,
    SPACE_MARK,
    Lexicon,
    BpeAcceptor,
    Normaliser,
)

# Unigram models score an unknown character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Bytes of text composed per batch. The lattice needs about 40 times as much memory.
LATTICE_TEXT_BYTES = 2**20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """A compiled SentencePiece model, serialised to executors with the job. See `load_codec`.

    Each row is processed whole and independently of row ids, duplicate rows and other columns.
    Null or empty text encodes to an empty list; a null or empty list decodes to an empty string.
    """

    def __init__(
        self,
        normaliser: Normaliser,
        lexicon: Lexicon,
        byte_ids: np.ndarray | None,
        surfaces: list[bytes],
        opening_surfaces: list[bytes],
    ):
        self.normaliser = normaliser
        self.lexicon = lexicon
        self.byte_ids = byte_ids
        self.n_ids = len(surfaces)
        self.surfaces = pa.array(surfaces + opening_surfaces, pa.large_binary())
        self.is_visible = np.array([bool(surface) for surface in surfaces])

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of piece ids."""
        return map_texts(text, self.encode_texts, "array<int>", LATTICE_TEXT_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode arrays of ids to text. Null or out-of-range ids decode as the unknown piece."""

        @F.arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return decode_batch(ids)

    def tokenise(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `ids`, `n_tokens` and `round_trip` (whether the ids decode to the input).

        `round_trip` is false when normalisation is lossy, e.g. if the text contains a space marker.
        """
        return_type = "struct<ids: array<int>, same: boolean>"
        encoded = map_texts(
            text_col, self._encode_and_check, return_type, LATTICE_TEXT_BYTES
        )
        n_tokens = F.size(encoded["ids"]).cast("long")
        return docs.withColumns(
            dict(ids=encoded["ids"], n_tokens=n_tokens, round_trip=encoded["same"])
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts. Segments between split points are deduplicated first."""
        code_points, offsets = self.normaliser.compose(texts.to_pylist())
        split_points = self.lexicon.cuts(code_points, offsets)
        segments = as_binaries(code_points, split_points).dictionary_encode()
        data, byte_offsets = as_bytes(segments.dictionary)
        encoded = self._solve(
            data.view(code_points.dtype), byte_offsets // code_points.itemsize
        ).take(segments.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[split_points.searchsorted(offsets)]
        if self.byte_ids is not None:
            return as_lists(ids, offsets)
        # Without byte fallback, collapse consecutive unknown characters into one unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.lexicon.unknown) | (
            ids[:-1] != self.lexicon.unknown
        )
        keep_mask[offsets] = True
        return as_lists(ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets])

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode a batch of id lists to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.lexicon.unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        visible_positions = np.append(np.flatnonzero(self.is_visible[ids]), len(ids))
        first_visible = visible_positions[visible_positions.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self.n_ids
        data, byte_offsets = as_bytes(self.surfaces.take(ids))
        return pa.array(
            map(_decode_utf8, as_binaries(data, byte_offsets[offsets]).to_pylist()),
            pa.string(),
        )

    def _solve(self, code_points: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return shortest-path ids, using byte fallback for unknown characters if enabled."""
        path = self.lexicon.shortest_paths(code_points, offsets)
        n_ids = (path != NO_PIECE).astype(np.int64)
        if self.byte_ids is None:
            return as_lists(np.repeat(path, n_ids), lengths_to_offsets(n_ids)[offsets])
        unknown_positions = np.flatnonzero(path == self.lexicon.unknown)
        n_ids[unknown_positions] += np.digitize(
            code_points[unknown_positions], [0x80, 0x800, 0x10000]
        )
        unknown_bytes = (
            code_points[unknown_positions].tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(path, n_ids)
        ids[ids == self.lexicon.unknown] = self.byte_ids[
            np.frombuffer(unknown_bytes, np.uint8)
        ]
        return as_lists(ids, lengths_to_offsets(n_ids)[offsets])

    def _encode_and_check(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_texts(texts)
        round_trips = pc.equal(self.decode_lists(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "same"])


def load_codec(model_file: str) -> PieceCodec:
    """Compile a BPE or unigram `.model` file. The file is only needed on the submitting machine."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    piece_types = ModelProto.SentencePiece
    spec = model.normalizer_spec
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    if model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models that mark the ends of words are not supported")

    rules = []
    if spec.precompiled_charsmap:
        rules = SentencePieceNormalizer(model_file=model_file).decompile()
    byte_ids = None
    if model.trainer_spec.byte_fallback:
        piece_to_id = {piece.piece: i for i, piece in enumerate(model.pieces)}
        byte_ids = np.array(
            [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
    prefix = (
        SPACE_MARK if spec.add_dummy_prefix or spec.remove_extra_whitespaces else ""
    )
    return PieceCodec(
        Normaliser(rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces),
        _build_lexicon(model),
        byte_ids,
        _surface_forms(model, ""),
        _surface_forms(model, prefix),
    )


def _build_lexicon(model: ModelProto) -> Lexicon:
    piece_types = [piece.type for piece in model.pieces]
    normal_type = ModelProto.SentencePiece.NORMAL
    unknown_id = piece_types.index(ModelProto.SentencePiece.UNKNOWN)
    piece_to_id = {
        piece.piece: i
        for i, piece in enumerate(model.pieces)
        if piece_types[i] == normal_type
    }
    scores = np.array([piece.score for piece in model.pieces])
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        scores[unknown_id] = scores[list(piece_to_id.values())].min() - UNKNOWN_PENALTY
        return Lexicon(piece_to_id, -scores, unknown_id, None)
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        acceptor = BpeAcceptor(piece_to_id, scores)
        reachable_pieces = {
            piece: i for piece, i in piece_to_id.items() if acceptor.can_form[i]
        }
        return Lexicon(reachable_pieces, np.ones(len(scores)), unknown_id, acceptor)
    raise ValueError("only BPE and unigram models are supported")


def _surface_forms(model: ModelProto, prefix_to_strip: str) -> list[bytes]:
    """Return the decoded bytes of each piece, indexed by id."""

    def decode_piece(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == piece.CONTROL:
            return b""
        if piece.type == piece.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
        return (
            piece.piece.removeprefix(prefix_to_strip).replace(SPACE_MARK, " ").encode()
        )

    return [decode_piece(piece) for piece in model.pieces]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
