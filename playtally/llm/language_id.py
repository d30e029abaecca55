"""Language identification with error-correcting output codes.

Each language is assigned a codeword. Each bit splits the languages into two classes and has a
naive Bayes classifier over hashed byte n-grams. Prediction selects the codeword with the lowest
loss, weighting each bit by its accuracy on that language (Escalera, Pujol and Radeva,
"Loss-weighted decoding for error-correcting output coding", 2008).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from playtally.llm.arrays import (
    sizes_to_offsets,
    byte_windows,
    flat_bytes,
    to_list_array,
    reduce_segments,
    slice_by_bytes,
)
from playtally.llm.frames import Columns, annotate, configure_session, sanitize_text

UNDETERMINED = "und"

_NGRAM_BYTES = (2, 4)
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.05
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 100

# Byte lookup table that replaces all ASCII except lowercase letters with a space.
_LETTERS = np.array(
    [b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` (values 1 and -1) and ``reliability`` have shape (languages, bits). ``weights`` has
    shape (bits, hash buckets).
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-odds per bit, divided by the square root of its n-gram count."""
        buckets, offsets = _hash_ngrams(texts)
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums[:, bit] = reduce_segments(weights.take(buckets), offsets)
        return sums / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and confidence for each row of ``margins``."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        likelihoods = np.exp(
            margins.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
        )
        return losses.argmin(axis=1), 1 / likelihoods.sum(axis=1)


def fit_language_model(
    labelled_docs: DataFrame, max_languages: int = 200
) -> LanguageModel:
    """Train on all rows that have a non-null ``lang`` and at least one letter in ``text``.

    Spark counts the n-grams and then evaluates every bit on every language. The data collected to
    the driver is bounded by the number of languages times the number of hash buckets. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    examples = labelled_docs.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    language_rows = examples.select("lang").distinct().take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    languages = tuple(sorted(row.lang for row in language_rows))
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.zeros((0, _BUCKETS)), np.zeros(code.shape)
        )

    label = array_position(lit(list(languages)), col("lang")) - 1
    examples = examples.select("text", label.alias("label"))
    counts = _count_ngrams(examples, len(languages))
    probs = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _BUCKETS
    odds = [
        probs[split > 0].mean(axis=0) / probs[split < 0].mean(axis=0)
        for split in code.T
    ]
    model = LanguageModel(
        languages, code, np.log(odds).astype(np.float32), np.ones(code.shape)
    )
    return replace(model, reliability=_estimate_bit_reliability(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns based only on ``text``.

    A text is ambiguous if its score is below ``min_score``. It is labelled ``und`` with score 0 if
    it is null or has no letters, or if the model has no languages. Ties resolve to the first
    language in sort order. All rows are preserved, no shuffle is needed, and existing columns with
    these names are replaced.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> Columns:
        best_index, score = (
            model.decode(model.margins(texts)) if model.languages else (-1, 0.0)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        score = np.where(has_letter, score, 0.0)
        predicted = labels[np.where(has_letter, best_index, -1)]
        return {"lang_pred": predicted, "score": score, "ambiguous": score < min_score}

    return annotate(
        docs, predict_batch, "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row of 1 and -1 values per language.

    Uses an exhaustive code for a few languages, and otherwise the random candidate with the
    largest minimum Hamming distance.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(np.resize([1, -1], n_languages)[:, None], n_bits)
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets and per-text offsets for lowercased, single-spaced words."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = flat_bytes(padded)
    data = _LETTERS[data]
    keep_mask = (data != 0x20) | (np.roll(data, 1) != 0x20)
    keep_mask[offsets[:-1]] = True
    offsets = sizes_to_offsets(reduce_segments(keep_mask, offsets))
    windows = byte_windows(data[keep_mask]).astype(np.uint64)
    # Mask each text's trailing windows so that n-grams do not cross into the next text.
    for remaining in range(1, max(_NGRAM_BYTES)):
        positions = (offsets[1:] - remaining)[np.diff(offsets) >= remaining]
        windows[positions] &= 2**64 - 2 ** (64 - 8 * remaining)
    hashes = [
        (windows >> 64 - 8 * size) * _HASH_MULTIPLIER >> 64 - _BUCKET_BITS
        for size in _NGRAM_BYTES
    ]
    return np.stack(hashes, axis=1).ravel().view(np.int64), offsets * len(_NGRAM_BYTES)


def _count_ngrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in slice_by_bytes(texts):
                    totals[label] += np.bincount(
                        _hash_ngrams(texts[chunk])[0], minlength=_BUCKETS
                    )
        for label, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": label * _BUCKETS + buckets, "grams": total[buckets]}
            )

    configure_session(examples.sparkSession)
    partial_counts = examples.mapInArrow(count_partition, "cell BIGINT, grams BIGINT")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    )
    counts = np.zeros((n_languages, _BUCKETS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["grams"].to_numpy()
    return counts


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's smoothed accuracy on each language, normalised to sum to 1 per language."""

    def predict_bits(texts: pa.Array) -> Columns:
        votes = model.margins(texts) > 0
        return {
            "votes": to_list_array(
                votes.ravel(), np.arange(len(texts) + 1) * votes.shape[1]
            )
        }

    votes = annotate(examples, predict_bits, "votes ARRAY<BOOLEAN>")
    votes = votes.selectExpr("label", "posexplode(votes) AS (bit, vote)")
    rates = votes.groupBy("label", "bit").agg(
        expr("(count_if(vote) + 1) / (count(*) + 2)")
    )
    accuracy = np.zeros(model.code.shape)
    for label, bit, positive_rate in rates.collect():
        accuracy[label, bit] = (
            positive_rate if model.code[label, bit] > 0 else 1 - positive_rate
        )
    return accuracy / accuracy.sum(axis=1, keepdims=True)
