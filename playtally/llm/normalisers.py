"""Exact softmax normalisers for many contexts built from a few shared components.

A context's predicted vector is the sum of two token vectors, each the sum of two *components*.
The exponential of a score therefore factorizes into one factor per component. Factors are computed
once and shared by all contexts, leaving one dot product over the symbols per context.
"""

from collections.abc import Iterator

import numpy as np

from playtally.llm.arrays import run_starts

# Chunk sizes for symbols and contexts, chosen to keep the working set in the CPU cache.
_SYMBOLS = 256
_CONTEXTS = 256
_WHOLE_CONTEXTS = 64
# Scores up to this magnitude can be safely exponentiated and summed in float32.
_SAFE_SCORE = 75
_CACHE_LINE = 64


def log_normalisers(
    components: np.ndarray,
    tokens: np.ndarray,
    pairs: np.ndarray,
    outputs: np.ndarray,
    bias: np.ndarray,
) -> np.ndarray:
    """Return the log-sum-exp of ``outputs @ predicted + bias`` for each context.

    Each column of ``pairs`` is a context and indexes two columns of ``tokens``. Each of those
    indexes two rows of ``components``.
    """
    score_bounds = (
        np.linalg.norm(components, axis=1) * np.linalg.norm(outputs, axis=1).max()
    )
    is_safe = score_bounds[tokens].sum(axis=0)[pairs].sum(axis=0) <= _SAFE_SCORE
    log_norms = np.empty(len(is_safe))
    if is_safe.any():
        totals = _compute_factorized_normalisers(
            components, tokens, pairs[:, is_safe], outputs, np.exp(bias - bias.max())
        )
        log_norms[is_safe] = np.log(totals) + bias.max()
    unsafe = np.flatnonzero(~is_safe)
    for chunk in _chunk_slices(len(unsafe), _WHOLE_CONTEXTS):
        scores = (
            components[tokens[:, pairs[:, unsafe[chunk]]]].sum(axis=(0, 1)) @ outputs.T
            + bias
        )
        scores -= (max_scores := scores.max(axis=1))[:, None]
        log_norms[unsafe[chunk]] = (
            np.log(np.exp(scores, out=scores).sum(axis=1)) + max_scores
        )
    return log_norms


def _compute_factorized_normalisers(
    components: np.ndarray,
    tokens: np.ndarray,
    pairs: np.ndarray,
    outputs: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    """Compute normalisers with contexts grouped by their rarer token, the key.

    Only the other token of each context, the partner, needs a lookup table entry.
    """
    token_counts = np.bincount(pairs.ravel()).astype(np.int32)
    keys, partners = np.where(
        token_counts[pairs[0]] <= token_counts[pairs[1]], pairs, pairs[::-1]
    )
    partner_counts = np.bincount(partners)
    lookup_tokens = np.argsort(-partner_counts)
    partners = np.argsort(lookup_tokens)[partners]
    lookup_tokens = tokens[:, lookup_tokens[: np.count_nonzero(partner_counts)]]

    # Sort by group size so that equally sized groups form rectangular tiles.
    group_sizes = np.bincount(keys)
    order = np.argsort(group_sizes[keys] << 32 | keys)
    keys, partners = keys[order], partners[order]
    keys = keys[run_starts(keys)]
    totals = np.zeros(len(order))
    partial_sums = np.empty(len(order), np.float32)
    tiles, start = [], 0
    gather_buffer = _rows(max(group_sizes.max(), _CONTEXTS))
    for block_keys in np.split(keys, np.flatnonzero(run_starts(group_sizes[keys]))[1:]):
        width = group_sizes[block_keys[0]]
        span = slice(start, start := start + width * len(block_keys))
        partner_ids = partners[span].reshape(-1, width)
        sums = partial_sums[span].reshape(-1, width)
        for chunk in _chunk_slices(len(block_keys), max(_CONTEXTS // (width + 1), 1)):
            tile_buffer = gather_buffer[: sums[chunk].size].reshape(-1, width, _SYMBOLS)
            key_components = tokens.take(block_keys[chunk], axis=1)
            tiles.append(
                (*key_components, partner_ids[chunk], tile_buffer, sums[chunk])
            )

    padding = -len(priors) % _SYMBOLS
    outputs = np.pad(outputs, [(0, padding), (0, 0)])
    priors = np.pad(priors, (0, padding))
    factors = _rows(len(components))
    lookup = _rows(lookup_tokens.shape[1])
    left_buffer = _rows(_CONTEXTS)
    right_buffer = _rows(_CONTEXTS)

    def multiply_factors(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        # NumPy only gathers directly into the output buffer with bounds checking off ("clip").
        product = factors.take(left_ids, 0, left_buffer[: len(left_ids)], "clip")
        product *= factors.take(right_ids, 0, right_buffer[: len(left_ids)], "clip")
        return product

    for symbols in _chunk_slices(len(priors), _SYMBOLS):
        output_block = outputs[symbols].T.copy()
        for chunk in _chunk_slices(len(components), _CONTEXTS):
            np.exp(components[chunk] @ output_block, out=factors[chunk])
        for chunk in _chunk_slices(len(lookup), _CONTEXTS // 2):
            np.multiply(
                multiply_factors(*lookup_tokens[:, chunk]),
                priors[symbols],
                out=lookup[chunk],
            )
        for left_ids, right_ids, partner_ids, tile_buffer, sums in tiles:
            key_components = multiply_factors(left_ids, right_ids)[:, None]
            np.vecdot(
                lookup.take(partner_ids, 0, tile_buffer, "clip"),
                key_components,
                out=sums,
            )
        totals += partial_sums
    totals[order] = totals.copy()
    return totals


def _rows(n_rows: int) -> np.ndarray:
    """Allocate an uninitialised buffer of factor rows, each aligned to a cache line."""
    buffer = np.empty(n_rows * _SYMBOLS + _CACHE_LINE, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE // buffer.itemsize
    return buffer[offset : offset + n_rows * _SYMBOLS].reshape(n_rows, _SYMBOLS)


def _chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))
