"""An interpolated modified Kneser-Ney model of byte n-grams, stored in Spark tables.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1998. A byte-level model needs no vocabulary and supports any script. An n-gram's key is
its bytes prefixed with a 1, so its context and suffixes are bit shifts and masks of the key.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit, shiftright

from playtally.llm.arrays import byte_windows, flat_bytes, reduce_segments
from playtally.llm.blocks import KeyExtractor, TextBlocks, count_keys
from playtally.llm.frames import Columns
from playtally.sources.scratch import materialize

MAX_ORDER = 7

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xff", b"\xfe"
# Every byte except the start marker can be predicted.
_VOCAB_SIZE = 255
# Up to this order there are at most 65,536 n-grams, regardless of corpus size.
_BROADCAST_ORDER = 2
# Fallback discounts for counts 1, 2 and 3+ when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


class KneserNey:
    """A language model trained on the ``text`` column of ``training``; uniform if it is empty."""

    def __init__(self, training: DataFrame, order: int = 5) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        self._order = order
        self._keys = KeyExtractor(partial(byte_grams, order=order), "BIGINT")
        raw_counts = materialize(count_keys(training, self._keys), "gram-counts")
        counts = materialize(_with_continuation_counts(raw_counts, order), "counts")
        self._grams = with_discounts(counts, order)

    def log_probabilities(self, keys: DataFrame) -> DataFrame:
        """Add ``log_prob``, the natural log probability of each full-length ``key``'s last byte."""
        scored = keys.withColumn("prob", lit(1 / _VOCAB_SIZE))
        for size in range(1, self._order + 1):
            level = self._grams.filter(col("order") == size)
            ngrams = level.selectExpr("key AS gram", "count - discount AS own")
            contexts = level.groupBy(shiftright("key", 8).alias("context")).agg(
                F.sum("count").alias("total"), F.sum("discount").alias("freed")
            )
            if size <= _BROADCAST_ORDER:
                ngrams = broadcast(ngrams)
            if size - 1 <= _BROADCAST_ORDER:
                contexts = broadcast(contexts)
            scored = (
                scored.withColumn("gram", _suffix_key(size))
                .withColumn("context", shiftright("gram", 8))
                .join(ngrams, "gram", "left")
                .join(contexts, "context", "left")
                .selectExpr(
                    "key",
                    "coalesce((coalesce(own, 0) + freed * prob) / total, prob) prob",
                )
            )
        return scored.selectExpr("key", "float(ln(prob)) AS log_prob")

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its per-byte ``perplexity``, counting the end marker as a byte."""
        blocks = TextBlocks(docs.drop("perplexity"), self._keys)
        return blocks.resolve(self._answer, _compute_perplexity, "perplexity DOUBLE")

    def spellings(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` (words separated by single spaces) with a ``spelling`` score.

        Each word is scored as a separate text, and the mean per-byte log probabilities are summed.
        """
        extractor = KeyExtractor(
            partial(_extract_byte_ngrams, order=self._order), "BIGINT"
        )
        blocks = TextBlocks(docs.drop("spelling"), extractor)
        return blocks.resolve(self._answer, _spelling, "spelling DOUBLE")

    def _answer(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            self.log_probabilities(requests.select("key").distinct()), "key"
        )


def byte_grams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    padded = pc.binary_join_element_wise(
        _START * (order - 1), texts.cast(pa.binary()), _END, b""
    )
    data, bounds = flat_bytes(padded)
    is_target = data[order - 1 :] != _START[0]
    ngrams = (byte_windows(data)[: len(is_target)] >> 64 - 8 * order)[is_target]
    ngrams |= 1 << 8 * order
    return pa.array(ngrams.view(np.int64)), bounds - (order - 1) * np.arange(
        len(bounds)
    )


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    words = pc.split_pattern(texts, " ")
    ngrams, bounds = byte_grams(words.flatten(), order)
    return ngrams, bounds[words.offsets.to_numpy()]


def _suffix_key(size: int) -> Column:
    return expr(f"key % {256**size}L + {256**size}L")


def _with_continuation_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return ``order, key, count``, where lower orders count distinct preceding bytes."""
    levels = [raw_counts.withColumn("order", lit(order))]
    for size in range(1, order):
        higher_order = raw_counts.select(_suffix_key(size + 1).alias("key")).distinct()
        continuation_counts = higher_order.groupBy(
            _suffix_key(size).alias("key")
        ).count()
        levels.append(continuation_counts.withColumn("order", lit(size)))
    return reduce(DataFrame.unionByName, levels)


def with_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's ``discount``, estimated from the counts of all n-grams of its order."""
    histogram = (
        counts.filter("count <= 4")
        .groupBy("order", col("count").alias("times"))
        .count()
    )
    count_of_counts = {
        (size, k): num_ngrams for size, k, num_ngrams in histogram.collect()
    }
    discounts = [
        discount
        for size in range(1, order + 1)
        for discount in estimate_discounts(
            [count_of_counts.get((size, k), 0) for k in (1, 2, 3, 4)]
        )
    ]
    discount = get(lit(discounts), expr("int(3 * order + least(count, 3) - 4)"))
    return counts.withColumn("discount", discount)


def estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate discounts from the numbers of n-grams seen exactly 1, 2, 3 and 4 times."""
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        k - (k + 1) * base * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _compute_perplexity(
    answers: pa.RecordBatch, rows: np.ndarray, bounds: np.ndarray
) -> Columns:
    log_probs = answers["log_prob"].to_numpy()[rows].astype(float)
    return {"perplexity": np.exp(-reduce_segments(log_probs, bounds) / np.diff(bounds))}


def _spelling(answers: pa.RecordBatch, rows: np.ndarray, bounds: np.ndarray) -> Columns:
    is_word_end = (answers["key"].to_numpy() % 256 == _END[0])[rows]
    word_bounds = np.append(0, np.flatnonzero(is_word_end) + 1)
    means = reduce_segments(
        answers["log_prob"].to_numpy()[rows].astype(float), word_bounds
    ) / np.diff(word_bounds)
    return {"spelling": reduce_segments(means, np.searchsorted(word_bounds, bounds))}
