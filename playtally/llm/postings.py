"""Find signatures shared by two or more distinct sets.

A *posting* records that a set has a signature. Nearly all signatures are unique, so postings are
shuffled to their signature's shard in packed binary bundles, and only shared ones become rows.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_bytes,
    in_duplicate_run,
    mix64,
    run_starts,
    slice_by_bytes,
)
from playtally.llm.partenum import set_ids, shingle_sets, signatures

_COLUMNS = ["signature", "set_id", "needed"]
_RECORD_DTYPE = np.dtype([*zip(_COLUMNS, ["<i8", "<i8", "<i4"]), ("shared", "?")])


def shared_postings(
    texts: DataFrame, width: int, threshold: Fraction, shards: int
) -> DataFrame:
    """Return ``signature, set_id, needed`` for shared signatures of ``text``; rows may repeat."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = PostingRouter(threshold, shards)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield router.bundles(*shingle_sets(batch["text"][chunk], width))

    bundles = texts.select("text").mapInArrow(
        emit_postings, "shard BIGINT, postings BINARY"
    )
    schema = ", ".join(f"{name} BIGINT" for name in _COLUMNS)
    return bundles.groupBy("shard").applyInArrow(_filter_shared_postings, schema)


class PostingRouter:
    """Routes one task's postings to shards, avoiding skew from frequent signatures.

    Duplicate sets are emitted once. If a signature is already shared within the task, one posting
    flagged as shared goes to the signature's shard, and the rest are salted across all shards.
    """

    def __init__(self, threshold: Fraction, shards: int) -> None:
        self._threshold, self._shards = threshold, shards
        self._posted: set[int] = set()
        self._frequent = np.empty(0, np.int64)

    def bundles(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        """Pack the postings of the given sets into one ``shard, postings`` row per target shard."""
        postings = np.hstack(
            list(signatures(*self._unposted(shingles, offsets), self._threshold))
        )
        signature, set_id, _ = postings
        order = np.argsort(signature)
        sorted_sigs = signature[order]
        is_first = run_starts(sorted_sigs)
        is_frequent = self._frequent.searchsorted(
            sorted_sigs, "right"
        ) > self._frequent.searchsorted(sorted_sigs)
        self._frequent = np.union1d(
            self._frequent, sorted_sigs[2:][sorted_sigs[2:] == sorted_sigs[:-2]]
        )

        is_shared = np.empty(len(order), bool)
        shard_key = signature ^ set_id
        is_shared[order] = is_frequent | in_duplicate_run(is_first)
        shard_key[order[is_first & ~is_frequent]] = sorted_sigs[is_first & ~is_frequent]
        shard = (mix64(shard_key) % self._shards).astype(
            np.min_scalar_type(self._shards)
        )
        # A stable sort keeps each set's postings together, which improves shuffle compression.
        shard_order = np.argsort(shard, kind="stable")
        records = np.rec.fromarrays(
            [*postings[:, shard_order], is_shared[shard_order]], _RECORD_DTYPE
        )
        starts = np.flatnonzero(run_starts(shard[shard_order]))
        return pa.record_batch(
            {
                "shard": shard[shard_order[starts]].astype(np.int64),
                "postings": to_binary_array(records, np.append(starts, len(records))),
            }
        )

    def _unposted(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)
        is_new = np.zeros(len(offsets) - 1, bool)
        for i, set_id in enumerate(set_ids(shingles, offsets).tolist()):
            is_new[i] = set_id not in self._posted
            self._posted.add(set_id)
        return shingles[np.repeat(is_new, sizes)], sizes_to_offsets(sizes[is_new])


def _filter_shared_postings(bundles: pa.Table) -> pa.Table:
    """Deduplicate a shard's postings and drop signatures that belong to only one set."""

    def select_shared(postings: np.ndarray, order: np.ndarray) -> np.ndarray:
        is_repeated = in_duplicate_run(run_starts(postings["signature"][order]))
        return postings[order[is_repeated | postings["shared"][order]]]

    postings = flat_bytes(bundles["postings"].combine_chunks())[0].view(_RECORD_DTYPE)
    postings = select_shared(postings, np.argsort(postings["signature"]))
    # The remaining postings may still include duplicates of one set from different tasks.
    signature = postings["signature"]
    set_id = postings["set_id"]
    order = np.lexsort([~postings["shared"], set_id, signature])
    postings = select_shared(
        postings, order[run_starts(signature[order]) | run_starts(set_id[order])]
    )
    return pa.table({name: postings[name].astype(np.int64) for name in _COLUMNS})
