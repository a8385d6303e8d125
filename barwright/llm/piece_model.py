"""Load a SentencePiece model file as a table of lattice edges."""

import math
import os
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barwright.llm.texts import Ragged, sizes_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# The piece table is broadcast, so its size is capped.
MAX_PIECES = 1 << 20

_PAIR_HASH_BUCKETS = 1 << 22


class Piece(NamedTuple):
    """A row of the piece table. The last three fields record the piece's BPE merge history.

    ``seam`` is the length of the left symbol in the final merge. ``head[n - 1]`` is the score of the merge that
    consumes the prefix of length ``n``: negative infinity for the whole piece, which is never consumed, and
    infinity if the prefix never forms a symbol. ``tail`` is the equivalent for suffixes.
    """

    piece: str
    id: int
    score: float
    seam: int | None = None
    head: list[float] | None = None
    tail: list[float] | None = None


PIECE_SCHEMA = (
    "piece string, id int, score float, seam int, head array<float>, tail array<float>"
)


class PieceModel:
    """A unigram or BPE model. Other types, and models with user-defined or unused pieces, raise ``ValueError``."""

    def __init__(self, serialized: bytes):
        proto = ModelProto.FromString(serialized)
        piece_types = ModelProto.SentencePiece
        trainer_spec = proto.trainer_spec
        normalizer_spec = proto.normalizer_spec
        marks_word_starts = (
            normalizer_spec.escape_whitespaces
            and not trainer_spec.treat_whitespace_as_suffix
        )
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not marks_word_starts
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of a word are supported"
            )
        if len(proto.pieces) > MAX_PIECES or any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in proto.pieces
        ):
            raise ValueError(
                f"A model may have at most {MAX_PIECES} pieces, none of them user-defined or unused"
            )

        self.serialized = serialized
        self.unknown_id = next(
            piece_id
            for piece_id, p in enumerate(proto.pieces)
            if p.type == piece_types.UNKNOWN
        )
        self.drops_leading_space = (
            normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        )
        bytes_by_id = {
            piece_id: int(p.piece[1:-1], 16)
            for piece_id, p in enumerate(proto.pieces)
            if p.type == piece_types.BYTE
        }
        self.byte_ids = sorted(bytes_by_id, key=bytes_by_id.get)

        normal_pieces = [
            Piece(p.piece, piece_id, p.score)
            for piece_id, p in enumerate(proto.pieces)
            if p.type == piece_types.NORMAL
        ]
        self.merges = trainer_spec.model_type == TrainerSpec.BPE
        self.pieces = (
            _with_merge_history(normal_pieces) if self.merges else normal_pieces
        )
        self.longest_piece = max(len(entry.piece) for entry in self.pieces)
        # SentencePiece scores an unknown character 10 below its least likely piece.
        self.unknown_score = min(entry.score for entry in normal_pieces) - 10

        self.surfaces = [b""] * len(proto.pieces)
        self.surfaces[self.unknown_id] = trainer_spec.unk_surface.encode()
        for entry in normal_pieces:
            self.surfaces[entry.id] = entry.piece.encode()
        for piece_id, byte in bytes_by_id.items():
            self.surfaces[piece_id] = bytes([byte])

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file on the driver. Defaults to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    def without_normalization(self) -> bytes:
        """Serialize the model with normalisation disabled, for text that is already normalised."""
        proto = ModelProto.FromString(self.serialized)
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.add_dummy_prefix = (
            proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        return proto.SerializeToString()

    def word_splitter(self) -> "WordSplitter":
        """Build the pre-tokenizer that executors use to split texts into words for this model."""
        pairs = {
            (ord(left), ord(right))
            for entry in self.pieces
            for left, right in pairwise(entry.piece)
        }
        left, right = np.array(sorted(pairs), np.uint32).reshape(-1, 2).T
        return WordSplitter(
            SentencePieceProcessor(model_proto=self.serialized),
            _hash_pairs(left, right),
        )

    def decoder(self) -> "Decoder":
        """Build the decoder that executors use to convert this model's piece ids back to text."""
        return Decoder(
            pa.array(self.surfaces, pa.binary()),
            self.unknown_id,
            self.drops_leading_space,
        )


class Decoder(NamedTuple):
    """Maps piece ids to bytes, which are concatenated before UTF-8 decoding because a piece may be a single byte."""

    surfaces: pa.Array
    unknown_id: int
    drops_leading_space: bool

    def texts(self, piece_ids: pa.Array) -> list[str]:
        """Decode each non-null list of piece ids to text."""
        ids = Ragged.of(piece_ids)
        space_mark = SPACE_MARK.encode()
        flat_ids = ids.items.fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        joined = pc.binary_join(
            Ragged(self.surfaces.take(flat_ids), ids.offsets).to_arrow(), b""
        )
        prefix = space_mark if self.drops_leading_space else b""
        return [
            text.removeprefix(prefix).replace(space_mark, b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]


class WordSplitter(NamedTuple):
    """Normalises texts and splits them between characters that are not adjacent in any piece.

    No piece can span such a boundary, so each word can be segmented independently. Character pairs are hashed; a
    collision only causes a valid boundary to be skipped.
    """

    normalizer: SentencePieceProcessor
    joined_cells: np.ndarray

    def split(self, texts: pa.Array) -> Ragged:
        """Split each text into words that concatenate to its normalised form."""
        normalized = self.normalizer.normalize(texts.to_pylist())
        text_starts = sizes_to_offsets([len(text) for text in normalized])
        joined = "".join(normalized)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        utf8 = joined.encode()
        joinable = np.zeros(_PAIR_HASH_BUCKETS, bool)
        joinable[self.joined_cells] = True
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~joinable.take(
            _hash_pairs(code_points[:-1], code_points[1:])
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = np.flatnonzero(
            (np.frombuffer(utf8 + b" ", np.uint8) & 0xC0) != 0x80
        )
        word_offsets = pa.py_buffer(byte_offsets[boundaries].astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, word_offsets, pa.py_buffer(utf8)
        )
        return Ragged(words, np.searchsorted(boundaries, text_starts))


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(40503) + right) & (_PAIR_HASH_BUCKETS - 1)


def _with_merge_history(pieces: list[Piece]) -> list[Piece]:
    """Return the pieces reachable by BPE merges, each with its prefix and suffix merge history."""
    scores = {entry.piece: entry.score for entry in pieces}
    return [merged for entry in pieces if (merged := _replay_merges(entry, scores))]


def _replay_merges(entry: Piece, scores: dict[str, float]) -> Piece | None:
    symbols = list(entry.piece)
    left_length = None
    min_score = math.inf
    prefix_scores = [math.inf] * (len(symbols) - 1) + [-math.inf]
    suffix_scores = prefix_scores.copy()
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores)
        if best_score == -math.inf:
            return None
        merge_idx = pair_scores.index(best_score)
        if merge_idx == 0:
            prefix_scores[len(symbols[0]) - 1] = best_score
        if merge_idx == len(pair_scores) - 1:
            suffix_scores[len(symbols[-1]) - 1] = best_score
        left_length = len(symbols[0])
        min_score = min(min_score, best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    if min_score < entry.score:
        raise ValueError(
            f"The piece {entry.piece!r} outranks one of its parts, which a trained BPE model never does"
        )
    return entry._replace(seam=left_length, head=prefix_scores, tail=suffix_scores)
