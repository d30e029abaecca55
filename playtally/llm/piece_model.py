"""A SentencePiece model as a weighted piece table, with helpers for lattice encoding."""

from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from playtally.llm.arrays import to_binary_array, flat_bytes

# A merge key packs five fields: leading merge rank and position, step, own rank and position.
PLACE_BITS, RANK_BITS, _STEP_BITS = 8, 19, 8
STEP_SHIFT = PLACE_BITS + RANK_BITS
_LEAD_SHIFT = STEP_SHIFT + _STEP_BITS
# Keys from this value up sort after all merge keys and store a final piece's id in own rank.
PIECE_KEYS = 1 << _LEAD_SHIFT + STEP_SHIFT
# Amount added to a key for each character of its piece's start offset.
KEY_PER_PLACE = (1 << _LEAD_SHIFT) + 1
MAX_WORD_CHARS = 2**PLACE_BITS - 1

SPACE_MARKER = "▁"
# No piece contains this code point, so it separates a word from the dummy prefix space.
_SENTINEL_CHAR = "\U0010ffff"
# Each of the library's normalisation rules changes something in this text.
_NORMALIZATION_PROBE = " A  ﬁ\t"


class PieceModel:
    """Wrapper for a serialised model. Pieces and words use plain spaces, not ``SPACE_MARKER``."""

    def __init__(self, serialised: bytes) -> None:
        self.processor = model = SentencePieceProcessor(model_proto=serialised)
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the model must spell unknown characters as bytes")
        self.prefix = " " if model.normalize("a").startswith(SPACE_MARKER) else ""
        self._verbatim = (
            model.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARKER, " ")
            == self.prefix + _NORMALIZATION_PROBE
        )

    def ids(self) -> dict[str, int]:
        """Map each piece to its id, excluding control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        return {model.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in normal_ids}

    @cached_property
    def table(self) -> pa.Table:
        """Table of ``piece, weight`` for the pieces reachable through BPE merges.

        A weight lists the sorted keys of the merges that build the piece at position 0, followed
        by the key of the piece itself.
        """
        ids = self.ids()
        scores = {
            piece: self.processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        rows = [
            {"piece": piece, "weight": [*merges, PIECE_KEYS | piece_id << PLACE_BITS]}
            for piece, piece_id in ids.items()
            if len(merges := _merge_keys(piece, ranks)) == len(piece) - 1
        ]
        return pa.Table.from_pylist(rows)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control symbols decode to empty bytes."""
        surfaces = [b""] * len(self.processor)
        surfaces[self.processor.unk_id()] = self.processor.decode(
            self.processor.unk_id()
        ).encode()
        for piece, piece_id in self.ids().items():
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        return surfaces

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them between characters that are never adjacent in a piece."""
        data, offsets = flat_bytes(
            pa.array(map(self._normalised, texts.to_pylist()), pa.string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode already normalised words with the SentencePiece library."""
        prefix_length = len(self.processor.encode(_SENTINEL_CHAR))
        ids = [
            self.processor.encode(_SENTINEL_CHAR + word)[prefix_length:]
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _normalised(self, text: str) -> str:
        normalised = (
            self.prefix + text
            if text and self._verbatim
            else self.processor.normalize(text)
        )
        return normalised.replace(SPACE_MARKER, " ")

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of the byte pairs that occur in no piece and whose second byte starts a character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pairs = {pair for piece in self.ids() for pair in pairwise(piece.encode())}
        can_split[tuple(zip(*pairs))] = False
        return can_split.ravel()


@lru_cache(maxsize=1)
def piece_model(serialised: bytes) -> PieceModel:
    """Load a serialised model, cached per process."""
    return PieceModel(serialised)


def _merge_keys(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return keys for the merges of ``piece`` that sort in the order BPE applies them.

    Merges are applied by rank, then left to right. A merge that outranks one it depends on is
    applied right after that *leading* merge, so its key is prefixed with the leading merge's.
    """
    boundaries = list(range(len(piece) + 1))
    keys = []
    lead_key = -1
    step = 0
    while candidates := [
        (ranks[piece[start:end]] << PLACE_BITS | start, middle)
        for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
        if piece[start:end] in ranks
    ]:
        merge_key, middle = min(candidates)
        lead_key, step = (
            (merge_key, 0) if merge_key > lead_key else (lead_key, step + 1)
        )
        keys.append(lead_key << _LEAD_SHIFT | step << STEP_SHIFT | merge_key)
        boundaries.remove(middle)
    return keys
