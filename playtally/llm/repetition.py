"""Quality rules for repetition within a document, detected with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

from playtally.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    in_duplicate_run,
    to_list_array,
    mix64,
    parent_indices,
    reduce_segments,
    run_starts,
)
from playtally.llm.frames import Columns, annotate

# Characters that are typical of markup and spam.
_SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    n_repeat_words BIGINT, repeat_chars BIGINT, longest_repeat BIGINT,
    repeat_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must satisfy to be kept."""

    min_words: int = 20
    # Shorter phrases repeat naturally in ordinary prose.
    min_repeat_words: int = 8
    # Maximum fraction of word characters covered by repeats, including first occurrences.
    max_covered_fraction: float = 0.3
    # Repeat length is capped at this word count or this fraction of all words, whichever is larger.
    max_repeat_words: int = 200
    max_repeat_fraction: float = 0.1


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for ``text`` and a ``kept`` flag. No shuffle is required.

    Words are split on ASCII whitespace and are case-sensitive. A repeat is a sequence of at least
    ``min_repeat_words`` words that occurs twice in the same text; the occurrences may overlap.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``, ``n_dup_lines``: number of markup characters and of duplicate non-blank lines.
    - ``repeat_spans``: the union of all repeats, as end-exclusive code point offsets.
    - ``n_repeat_words``, ``repeat_chars``: number of words in those spans and their total length.
    - ``longest_repeat``: length of the longest repeat in words, or 0.

    All rows are preserved and evaluated independently. Null text is treated as empty and is not
    kept. Thresholds are inclusive. Existing columns with the same names are overwritten.
    """
    with_metrics = annotate(
        docs,
        partial(_compute_metrics, min_repeat=rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    covered_fraction = coalesce(try_divide("repeat_chars", "word_chars"), lit(0.0))
    max_repeat_length = greatest(
        lit(rules.max_repeat_words), col("n_words") * rules.max_repeat_fraction
    )
    return with_metrics.withColumn(
        "kept",
        (col("n_words") >= rules.min_words)
        & (covered_fraction <= rules.max_covered_fraction)
        & (col("longest_repeat") <= max_repeat_length),
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    The last symbol must be unique. Each pass doubles the compared prefix length and sorts
    only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(symbols)
    order = np.argsort(symbols)
    keys, tied = symbols[order], np.arange(size)
    rank = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int64)
    ranks_by_width = {}
    while len(tied):
        width = 2 ** len(ranks_by_width)
        is_first = run_starts(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0))
        ranks_by_width[width] = rank.astype(np.int32)
        lcp[tied[~is_first]] = width
        tied = tied[in_duplicate_run(is_first)]
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[suffixes + width]
        key_order = np.argsort(keys)
        order[tied], keys = suffixes[key_order], keys[key_order]
    # Each LCP is still rounded down to a power of two. Recover the lower bits from the saved ranks.
    for width, ranks in reversed(ranks_by_width.items()):
        idx = np.flatnonzero(lcp > width)
        lcp[idx] += width * (
            ranks[order[idx] + lcp[idx]] == ranks[order[idx - 1] + lcp[idx]]
        )
    return order, lcp


def _repeat_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that repeats in its text.

    This is the depth of the innermost LCP interval containing the word's suffix. All texts can
    share one suffix array, because each has its own hash salt and ends in a unique sentinel.
    """
    salts = mix64(np.arange(1, len(words.bounds)))
    text_indices = parent_indices(words.bounds)
    symbols = np.insert(words.hashes() + salts[text_indices], words.bounds[1:], salts)
    order, lcp = suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths[np.arange(len(text_indices)) + text_indices]


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words = TokenizedTexts(texts)
    lengths = _repeat_lengths(words)
    lengths[lengths < min_repeat] = 0
    position = np.arange(len(lengths))
    # Only maximal repeats advance the running end position; all others are nested within them.
    is_covered = position < np.maximum.accumulate(position + lengths)

    char_offsets = sizes_to_offsets(words.data & 0xC0 != 0x80)
    word_lengths = char_offsets[words.ends] - char_offsets[words.starts]
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": reduce_segments(word_lengths, words.bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": reduce_segments(is_covered, words.bounds),
        "repeat_chars": reduce_segments(word_lengths * is_covered, words.bounds),
        "longest_repeat": reduce_segments(lengths, words.bounds, np.maximum),
        "repeat_spans": _build_repeat_spans(words, is_covered, char_offsets),
    }


def _build_repeat_spans(
    words: TokenizedTexts, is_covered: np.ndarray, char_offsets: np.ndarray
) -> pa.Array:
    continues_span = np.zeros(len(is_covered) + 1, bool)
    continues_span[1:-1] = is_covered[1:] & is_covered[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(is_covered & ~continues_span[:-1])
    last = np.flatnonzero(is_covered & ~continues_span[1:])
    span_offsets = np.searchsorted(first, words.bounds)
    text_starts = char_offsets[words.text_bounds[parent_indices(span_offsets)]]
    endpoints = [
        char_offsets[words.starts[first]] - text_starts,
        char_offsets[words.ends[last]] - text_starts,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(endpoints, ["start", "end"]), span_offsets
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
