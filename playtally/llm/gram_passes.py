"""Kneser-Ney counts of numbered words, made where they are needed and never stored.

A table of all n-grams is many times its text. But every count that bears on a word comes from
n-grams with the same previous word. So texts are taken in *passes*, each for a range of previous
words, and the training n-grams meet those to be scored in the *shard* of their context. Only a sum
per text outlasts a pass.

A context that is too frequent for one shard is *crowded*. Its n-grams are dealt by their last word
too, its totals are summed beforehand, and their longer forms meet in a further shuffle.

In a task, n-grams are the columns of an array ``words``. Its first row has their last words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.llm.arrays import mix64, run_starts
from playtally.llm.bundles import Dealing
from playtally.llm.coded_texts import TOKEN_ID_DTYPE, unpack_token_ids, count_tokens
from playtally.llm.kneser_ney import estimate_discounts
from playtally.sources.scratch import materialize

UNKNOWN, START, FIRST_WORD = range(3)

_TRAINING, _ASKED, _SCORED = range(3)
_BUNDLE_SCHEMA = "shard INT, kind INT, payload BINARY"
# Arrays with a record at each place of their last axis.
_Records = tuple[np.ndarray, ...]
# What follows the words in each kind of record: a count, or a row and its log probability so far.
_DTYPES_BY_KIND = {_TRAINING: ["u4"], _ASKED: ["i8", "f4"], _SCORED: ["i8", "f8"]}
_RECORDS_PER_BATCH = 400_000
_SAMPLES_PER_HOT_CONTEXT = 32
_RANGE_SAMPLE_SIZE = 50_000


@dataclass(frozen=True)
class PassSizes:
    """How the work is cut up. This has no effect on any probability."""

    shard_tokens: int = 1_000_000
    crowded_tokens: int = 500_000
    pass_tokens: int = 6_000_000
    # Each pass reads all tokens, so their number is bounded; beyond it they get more shards.
    max_passes: int = 12

    def passes(self, tokens: int) -> int:
        return min(max(ceil(tokens / self.pass_tokens), 1), self.max_passes)


@dataclass(frozen=True)
class _ShuffleStage:
    """The shuffle that deals n-grams by their last ``size`` words of context.

    It takes those whose shorter context is in ``entering``, and leaves ``crowded`` ones unfinished.
    """

    size: int
    entering: pd.Index
    crowded: pd.Index

    def takes(self, words: np.ndarray) -> np.ndarray:
        if self.size == 1:
            return np.ones(words.shape[1], bool)
        return _isin(_hash_contexts(words, self.size - 1), self.entering)

    def route(self, words: np.ndarray) -> np.ndarray:
        contexts = _hash_contexts(words, self.size)
        return contexts + words[0] * _isin(contexts, self.crowded)

    def levels(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        """From the longest context down: its size, and each n-gram's context, key and count."""
        crowded = _isin(_hash_contexts(words, self.size), self.crowded)
        longest = len(words) - 1
        waiting = words.compress(crowded, axis=1)
        if longest > self.size:
            words = words.compress(~crowded, axis=1)
            counts = counts[~crowded]
        for size in range(longest, self.size - 1, -1):
            if size == self.size < longest:
                firsts, _ = _count_by_key(
                    _hash_contexts(waiting, size + 1) + waiting[0]
                )
                words = np.concatenate([words, waiting[: len(words), firsts]], axis=1)
            contexts = _hash_contexts(words, size)
            firsts, sums = _count_by_key(contexts + words[0], counts)
            # A shorter n-gram counts the different words that precede it.
            words = words[: size + 1].take(firsts, axis=1)
            contexts, counts = contexts[firsts], None
            yield size, contexts, contexts + words[0], sums.astype(np.int64)


class NgramModel:
    """The orders from 2 to ``order`` of a model of the ``tokens`` of stored rows."""

    def __init__(self, training: DataFrame, order: int, sizes: PassSizes) -> None:
        self._training = training.select("tokens")
        self._order = order
        self._sizes = sizes
        self._tokens = count_tokens(training)
        self._meetings = self._plan_meetings()

        tallies = self._tallies()
        self._discounts, self._crowded_totals = {}, {}
        for size in range(1, order):
            level = tallies[tallies["size"] == size]
            having = [
                int(level["grams"][level["times"] == times].sum())
                for times in (1, 2, 3, 4)
            ]
            self._discounts[size] = discounts = np.array(
                [0, *estimate_discounts(having)]
            )
            level = level.assign(
                freed=level["grams"] * discounts.take(level["times"], mode="clip")
            )
            self._crowded_totals[size] = level.groupby("place")[
                ["total", "freed"]
            ].sum()

    def log_probabilities(
        self, texts: DataFrame, of_word: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """``row, log_prob`` for stored rows ``row, tokens``, given each word's own probability."""
        texts = texts.select("row", "tokens")
        order = self._order
        sums = []
        tokens = count_tokens(texts)
        ranges = self._ranges(texts, tokens, self._sizes.passes(tokens + self._tokens))
        shards = self._shards(max(tokens, self._tokens), len(ranges))
        for previous in ranges:
            ask = partial(
                _emit_scoring_requests, of_word, order, previous, self._meetings, shards
            )
            bundles = texts.coalesce(shards).mapInArrow(ask, _BUNDLE_SCHEMA)
            for done, meeting in enumerate(self._meetings):
                totals = self._crowded_totals[meeting.size]
                ahead = self._meetings[done:]
                score = partial(_score, of_word, ahead, self._discounts, totals, shards)
                met = _dealt(
                    bundles.union(self._posted(meeting, previous, shards)), shards
                )
                bundles = met.sortWithinPartitions("kind").mapInArrow(
                    score, _BUNDLE_SCHEMA
                )
            by_row = _dealt(bundles, shards).mapInArrow(
                _sum_log_probs, "row BIGINT, log_prob DOUBLE"
            )
            sums.append(materialize(by_row, "log-probabilities"))
        return (
            reduce(DataFrame.union, sums)
            .groupBy("row")
            .agg(F.sum("log_prob").alias("log_prob"))
        )

    def _ranges(self, texts: DataFrame, tokens: int, passes: int) -> list[range]:
        """Ranges of all word numbers that send about equally many n-grams to meetings."""
        order = self._order
        meetings = self._meetings
        cuts = []

        def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = _sampled(batch, order, min(1.0, _RANGE_SAMPLE_SIZE / tokens))
                for meeting in meetings:
                    yield pa.record_batch(
                        {"word": words[1, meeting.takes(words)].astype(np.int64)}
                    )

        if passes > 1 and tokens:
            known = texts.mapInArrow(sample, "word BIGINT").where(
                col("word") != UNKNOWN
            )
            cuts = known.approxQuantile(
                "word", [part / passes for part in range(1, passes)], 0.001
            )
        edges = sorted({0, *map(int, cuts), np.iinfo(TOKEN_ID_DTYPE).max + 1})
        return list(map(range, edges, edges[1:]))

    def _shards(self, tokens: int, passes: int) -> int:
        cores = self._training.sparkSession.sparkContext.defaultParallelism
        return max(ceil(tokens / passes / self._sizes.shard_tokens), cores)

    def _posted(
        self, meeting: _ShuffleStage, previous: range, shards: int
    ) -> DataFrame:
        post = partial(_emit_training_ngrams, meeting, self._order, previous, shards)
        tasks = self._shards(self._tokens, self._sizes.max_passes)
        return self._training.coalesce(tasks).mapInArrow(post, _BUNDLE_SCHEMA)

    def _plan_meetings(self) -> list[_ShuffleStage]:
        """Crowded contexts are estimated from a sample. Missing one costs time but no counts."""
        order = self._order
        least = self._sizes.crowded_tokens
        fraction = min(1.0, _SAMPLES_PER_HOT_CONTEXT / least)

        def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = _sampled(batch, order, fraction)
                for size in range(1, order):
                    keys = _hash_contexts(words, size).view(np.int64)
                    yield pa.record_batch(
                        {"size": np.full(len(keys), size), "key": keys}
                    )

        counts = self._training.mapInArrow(sample, "size LONG, key LONG").groupBy(
            "size", "key"
        )
        frequent = counts.count().where(col("count") >= least * fraction).collect()
        meetings = []
        entering = pd.Index(np.zeros(1, np.uint64))
        for size in range(1, order):
            keys = np.array(
                [key for length, key, _ in frequent if length == size], np.int64
            )
            meetings.append(
                _ShuffleStage(size, entering, pd.Index(keys.view(np.uint64)))
            )
            entering = meetings[-1].crowded
            if entering.empty:
                break
        return meetings

    def _tallies(self) -> pd.DataFrame:
        """How many ``grams`` were seen so many ``times``, up to 5, and their ``total`` count.

        They are split by the context's ``size`` and its ``place`` among the crowded ones, or -1.
        """
        keys = ["size", "place", "times"]
        measures = ["grams", "total"]
        schema = ", ".join(f"{name} BIGINT" for name in keys + measures)
        passes = ceil(self._sizes.passes(self._tokens) / 2)
        ranges = self._ranges(self._training, self._tokens, passes)
        shards = self._shards(self._tokens, len(ranges))
        found = [pd.DataFrame(columns=keys + measures, dtype=np.int64)]
        for meeting in self._meetings:
            for previous in ranges:
                dealt = _dealt(self._posted(meeting, previous, shards), shards)
                tallies = dealt.mapInArrow(
                    partial(_aggregate_count_stats, meeting), schema
                )
                summed = tallies.groupBy(keys).sum(*measures).toDF(*keys, *measures)
                found.append(materialize(summed, "gram-tallies").toArrow().to_pandas())
        return pd.concat(found, ignore_index=True)


def _dealt(bundles: DataFrame, shards: int) -> DataFrame:
    return bundles.repartitionById(shards, "shard")


def _emit_training_ngrams(
    meeting: _ShuffleStage,
    order: int,
    previous: range,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send the training n-grams of a pass to a meeting. Repeats travel as one, with a count."""
    grams = (_extract_ngrams(batch, order, previous)[0] for batch in batches)
    for (words,) in _coalesce_records(
        (some.compress(meeting.takes(some), axis=1),) for some in grams
    ):
        firsts, counts = _count_by_key(_hash_contexts(words, order - 1) + words[0])
        words = words.take(firsts, axis=1)
        yield _pack_bundles(
            _TRAINING, [*words, counts.astype(np.uint32)], meeting.route(words), shards
        )


def _aggregate_count_stats(
    meeting: _ShuffleStage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, parts in _unpack_by_kind(batches):
        for size, contexts, _, counts in meeting.levels(*_concat_records(parts)):
            cells = 6 * (meeting.crowded.get_indexer(contexts) + 1) + np.minimum(
                counts, 5
            )
            grams = np.bincount(cells)
            totals = np.bincount(cells, counts).astype(np.int64)
            used = np.flatnonzero(grams)
            columns = [
                np.full(len(used), size),
                used // 6 - 1,
                used % 6,
                grams[used],
                totals[used],
            ]
            yield pa.record_batch(columns, ["size", "place", "times", "grams", "total"])


def _emit_scoring_requests(
    of_word: Callable[[np.ndarray], np.ndarray],
    order: int,
    previous: range,
    meetings: list[_ShuffleStage],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def asked(batch: pa.RecordBatch) -> _Records:
        words, texts = _extract_ngrams(batch, order, previous)
        return words, batch["row"].to_numpy()[texts]

    for words, rows in _coalesce_records(map(asked, batches)):
        # The first meeting looks up the own probabilities of those that reach it.
        log_probs = np.zeros(len(rows))
        staying = np.flatnonzero(~_needs_next_stage(words, meetings))
        log_probs[staying] = np.log(of_word(words[0, staying]))
        yield from _route_ngrams(words, rows, log_probs, meetings, shards)


def _route_ngrams(
    words: np.ndarray,
    rows: np.ndarray,
    logs: np.ndarray,
    meetings: list[_ShuffleStage],
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Send n-grams to the next meeting, or to the sum of their text if it has no news for them."""
    if meetings:
        going = _needs_next_stage(words, meetings)
        words = words if going.all() else words.compress(going, axis=1)
        columns = [*words, rows[going], logs[going].astype(np.float32)]
        yield _pack_bundles(_ASKED, columns, meetings[0].route(words), shards)
        rows, logs = rows[~going], logs[~going]
    rows, sums = _sum_by_row([(rows, logs)])
    yield _pack_bundles(_SCORED, [rows, sums], rows, shards)


def _needs_next_stage(words: np.ndarray, meetings: list[_ShuffleStage]) -> np.ndarray:
    if not meetings:
        return np.zeros(words.shape[1], bool)
    return meetings[0].takes(words) & (words[meetings[0].size] != UNKNOWN)


def _score(
    of_word: Callable[[np.ndarray], np.ndarray],
    meetings: list[_ShuffleStage],
    discounts: dict[int, np.ndarray],
    crowded_totals: pd.DataFrame,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a shard's training n-grams, which come first, and let the others stream past."""
    meeting, *later = meetings
    crowded_totals = crowded_totals[crowded_totals.index >= 0]
    crowded_totals = crowded_totals.set_axis(meeting.crowded[crowded_totals.index])
    levels = {
        meeting.size: (
            pd.Series(index=meeting.crowded[:0], dtype=float),
            crowded_totals,
        )
    }
    for kind, parts in _unpack_by_kind(batches):
        if kind == _TRAINING:
            for size, contexts, keys, counts in meeting.levels(*_concat_records(parts)):
                freed = discounts[size].take(counts, mode="clip")
                groups, distinct = pd.factorize(contexts)
                sums = {
                    "total": np.bincount(groups, counts),
                    "freed": np.bincount(groups, freed),
                }
                totals = pd.DataFrame(sums, distinct)
                if size == meeting.size and len(crowded_totals):
                    totals = pd.concat(
                        [totals[~_isin(distinct, meeting.crowded)], crowded_totals]
                    )
                levels[size] = pd.Series(counts - freed, keys), totals
        elif kind == _ASKED:
            for words, rows, so_far in parts:
                if meeting.size == 1:
                    so_far = np.log(of_word(words[0])).astype(np.float32)
                probs = _interpolate(words, np.exp(so_far, dtype=float), levels)
                yield from _route_ngrams(words, rows, np.log(probs), later, shards)
        else:
            rows, sums = _sum_by_row(parts)
            yield _pack_bundles(_SCORED, [rows, sums], rows, shards)


def _interpolate(
    words: np.ndarray, probs: np.ndarray, levels: dict[int, tuple]
) -> np.ndarray:
    """Refine ``probs`` in place by ever longer contexts."""
    live = np.arange(len(probs))
    contexts = _hash_contexts(words, min(levels) - 1)
    for size, (grams, totals) in sorted(levels.items()):
        contexts = mix64(contexts + words[size][live])
        at = totals.index.get_indexer(contexts)
        # A context that training never saw is not the end of a longer one either.
        seen = np.flatnonzero(at >= 0)
        live = live[seen]
        at = at[seen]
        contexts = contexts[seen]
        own = np.append(grams.to_numpy(), 0)[
            grams.index.get_indexer(contexts + words[0][live])
        ]
        total = totals["total"].to_numpy()[at]
        freed = totals["freed"].to_numpy()[at]
        probs[live] = (own + freed * probs[live]) / total
    return probs


def _sum_log_probs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, parts in _unpack_by_kind(batches):
        yield pa.record_batch(list(_sum_by_row(parts)), ["row", "log_prob"])


def _sum_by_row(parts: Iterable[_Records]) -> _Records:
    rows, sums = np.empty(0, np.int64), np.empty(0)
    for own, log_probs in parts:
        starts = np.flatnonzero(run_starts(own))
        rows, sums = _concat_records(
            [(rows, sums), (own[starts], np.add.reduceat(log_probs, starts))]
        )
        firsts, sums = _count_by_key(mix64(rows), sums)
        rows = rows[firsts]
    return rows, sums


def _extract_ngrams(
    batch: pa.RecordBatch, order: int, previous: range
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams whose last word but one is in ``previous``, and the text of each."""
    numbers, bounds = unpack_token_ids(batch["tokens"])
    chosen = np.roll((numbers >= previous.start) & (numbers <= previous.stop - 1), 1)
    chosen[bounds[:-1]] = START in previous
    return _grams(numbers, bounds, np.flatnonzero(chosen), order)


def _sampled(batch: pa.RecordBatch, order: int, fraction: float) -> np.ndarray:
    numbers, bounds = unpack_token_ids(batch["tokens"])
    random = np.random.default_rng(numbers.sum())
    at = random.choice(
        len(numbers), random.binomial(len(numbers), fraction), replace=False
    )
    return _grams(numbers, bounds, np.sort(at), order)[0]


def _grams(
    numbers: np.ndarray, bounds: np.ndarray, at: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end ``at`` some places, and their texts."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(at, bounds)))
    place = at - bounds[texts]
    words = np.empty((order, len(at)), TOKEN_ID_DTYPE)
    early = np.flatnonzero(place < order)
    for back in range(order):
        numbers.take(at - back, out=words[back], mode="clip")
        words[back, early[place[early] < back]] = START
    return words, texts


def _hash_contexts(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words before each n-gram's last. Adding that word gives its key."""
    keys = np.zeros(words.shape[1], np.uint64)
    for back in range(1, size + 1):
        keys = mix64(keys + words[back])
    return keys


def _isin(keys: np.ndarray, listed: pd.Index) -> np.ndarray:
    return listed.get_indexer(keys) >= 0


def _count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and its count or the sum of its weights."""
    groups, distinct = pd.factorize(keys)
    at = np.empty(len(distinct), np.int64)
    at[groups] = np.arange(len(keys))
    return at, np.bincount(groups, weights)


def _concat_records(parts: Iterable[_Records]) -> _Records:
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*parts))


def _coalesce_records(parts: Iterable[_Records]) -> Iterator[_Records]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part[0].shape[-1]
        if size >= _RECORDS_PER_BATCH:
            yield _concat_records(held)
            held, size = [], 0
    if size:
        yield _concat_records(held)


def _pack_bundles(
    kind: int, columns: list[np.ndarray], keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """The records of each shard as one value: their width, then their bytes column by column.

    Most high bytes are alike, so in this order the shuffle's own compression is enough.
    """
    dealing = Dealing.by_hash(keys, shards)
    width = sum(column.itemsize for column in columns)
    dealt = (
        own[dealing.order].view(np.uint8).reshape(-1, own.itemsize) for own in columns
    )
    planes = np.stack([plane for octets in dealt for plane in octets.T])
    bounds = dealing.bounds
    used = np.flatnonzero(np.diff(dealing.bounds))
    packed = [
        width.to_bytes(2)
        + np.ascontiguousarray(planes[:, bounds[i] : bounds[i + 1]]).data
        for i in used
    ]
    kinds = np.full(len(used), kind, np.int32)
    columns = [used.astype(np.int32), kinds, pa.array(packed, pa.binary())]
    return pa.record_batch(columns, ["shard", "kind", "payload"])


def _unpack_by_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[_Records]]]:
    """Each run of bundles of one kind, as records in parts of bounded size."""

    def opened(payload: bytes) -> _Records:
        return (
            np.frombuffer(payload, np.uint8)[2:].reshape(
                int.from_bytes(payload[:2]), -1
            ),
        )

    def typed(kind: int, part: _Records) -> _Records:
        (planes,), fields = part, []
        for dtype in map(np.dtype, reversed(_DTYPES_BY_KIND[kind])):
            planes, own = np.split(planes, [-dtype.itemsize])
            fields.insert(0, _from_byte_planes(own, dtype))
        if len(planes):
            by_word = planes.reshape(-1, TOKEN_ID_DTYPE.itemsize, planes.shape[1])
            fields.insert(0, _from_byte_planes(by_word.swapaxes(0, 1), TOKEN_ID_DTYPE))
        return tuple(fields)

    bundles = (bundle for batch in batches for bundle in batch.to_pylist())
    for kind, run in groupby(bundles, lambda bundle: bundle["kind"]):
        parts = _coalesce_records(opened(bundle["payload"]) for bundle in run)
        yield kind, map(partial(typed, kind), parts)


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Numbers from an array for each of their bytes."""
    octets = np.empty((*planes.shape[1:], len(planes)), np.uint8)
    for place, plane in enumerate(planes):
        octets[..., place] = plane
    return octets.view(dtype)[..., 0]
