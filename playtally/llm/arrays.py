"""Vectorised steps on a batch of texts, for use inside tasks.

Ragged data is a flat array with *bounds*: item ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times larger than the text they are made from.
SLICE_BYTES = 1024 * 1024


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each item of ragged data."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten_lists(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in non-null lists, and their bounds."""
    return items.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(items).to_numpy()
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of up to ``size`` bytes. A longer text is a run of its own."""
    bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """The position of each value within its item."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def reduce_segments(
    values: np.ndarray, bounds: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """The sum, or another reduction, of each item's values; 0 for an item without any."""
    filled = bounds[1:] > bounds[:-1]
    reduced = combine.reduceat(values, bounds[:-1][filled])
    results = np.zeros(len(filled), reduced.dtype)
    results[filled] = reduced
    return results


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def in_duplicate_run(starts: np.ndarray) -> np.ndarray:
    """Whether each value is in a run of several, given where the runs start."""
    return ~(starts & np.roll(starts, -1))


def find_indices(table: pa.Array, wanted: pa.Array) -> np.ndarray:
    """Where each of a few distinct ``wanted`` values is in a larger ``table``, or -1."""
    hits = pc.index_in(table, wanted).fill_null(-1).to_numpy()
    rows = np.full(len(wanted), -1)
    rows[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
    return rows


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one. The constants are those of the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def byte_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


class TokenizedTexts:
    """The runs of bytes between ASCII white space in each of ``texts``.

    ``starts`` and ``ends`` are positions in ``data``; ``bounds`` says which words a text has.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = flat_bytes(texts)
        inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.text_bounds] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        windows = byte_windows(self.data)
        sizes = self.ends - self.starts

        def octets(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            left = left.astype(np.uint64)
            return mix64((windows[at] >> 8 * (8 - np.minimum(left, 8))) + mix64(left))

        hashes = octets(self.starts, sizes)
        long = np.flatnonzero(sizes > 8)
        bounds = sizes_to_offsets((sizes[long] - 1) // 8)
        word = long[parent_indices(bounds)]
        skipped = 8 * (places(bounds) + 1)
        hashes[long] += reduce_segments(
            octets(self.starts[word] + skipped, sizes[word] - skipped), bounds
        )
        return hashes
