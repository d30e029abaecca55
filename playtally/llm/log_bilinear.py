"""A NumPy log-bilinear model that predicts a symbol from the two preceding ones.

Each context embedding is projected by its own matrix, and the two are summed into a predicted
vector. A symbol's score is the dot product of that vector with its output embedding, plus a bias.
Training uses noise-contrastive estimation (Mnih and Teh, "A fast and simple algorithm for training
neural probabilistic language models", 2012), which avoids summing over the vocabulary; scoring
normalises exactly.
"""

import numpy as np
import pandas as pd

from playtally.llm.normalisers import log_normalisers

_BATCH_TOKENS = 2048
_CONTEXTS_PER_BATCH = 1_600_000
_NOISE_SAMPLES = 25
_LEARNING_RATE = 0.1
# Initial sum of squared gradients, which damps the first updates for rare symbols.
_ADAGRAD_INITIAL_ACCUMULATOR = 10.0


def trigrams(symbols: np.ndarray, offsets: np.ndarray, boundary: int) -> np.ndarray:
    """Return (symbol, lag 1, lag 2) rows, left-padding each text with ``boundary``."""
    lags = [symbols]
    for _ in range(2):
        lags.append(np.roll(lags[-1], 1))
        lags[-1][offsets[offsets < len(symbols)]] = boundary
    return np.stack(lags, axis=1)


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Pack each trigram's two context tokens into one 64-bit key."""
    return ngrams[:, 1].astype(np.int64) << 32 | ngrams[:, 2]


class LogBilinear:
    """A log-bilinear trigram model, initialised to predict the unigram distribution ``noise``.

    A token id is ``symbol + len(noise) * bucket``. Its context embedding is the sum of its symbol
    and bucket embeddings. Buckets are numbered from 1 to ``buckets``; 0 means no bucket.

    All weights and their AdaGrad accumulators are views into a single ``state`` vector, so
    models from different tasks can be averaged element-wise.
    """

    def __init__(
        self,
        noise: np.ndarray,
        dimensions: int,
        state: np.ndarray | None = None,
        buckets: int = 0,
    ) -> None:
        self.noise = noise
        self.dimensions = dimensions
        self.buckets = buckets
        n_symbols = len(noise)
        n_bucket_weights = (buckets + 1) * dimensions
        if state is None:
            rng = np.random.default_rng(0)
            inputs = rng.normal(0, 0.2, n_symbols * dimensions)
            # Initialise randomly, as identical buckets would diverge slowly. Bucket 0 stays zero.
            bucket_weights = np.pad(
                rng.normal(0, 0.2, buckets * dimensions), (dimensions, 0)
            )
            projection = np.tile(np.eye(dimensions) / 2, (2, 1))
            weights = np.concatenate(
                [
                    inputs,
                    np.zeros_like(inputs),
                    projection.ravel(),
                    np.log(noise),
                    bucket_weights,
                ]
            )
            state = np.concatenate(
                [weights, np.full_like(weights, _ADAGRAD_INITIAL_ACCUMULATOR)]
            )
        self.state = state.astype(np.float32)
        dense, sparse = np.split(self.state.reshape(2, -1), [-n_bucket_weights], axis=1)
        self._weights, self._squares = dense
        self._hashed, self._hashed_squares = (
            flat.reshape(-1, dimensions) for flat in sparse
        )
        matrices = self._weights[:-n_symbols].reshape(-1, dimensions)
        self._inputs, self._outputs, self._mixing = np.split(
            matrices, [n_symbols, 2 * n_symbols]
        )
        self._bias = self._weights[-n_symbols:]

    def __reduce__(self) -> tuple:
        return LogBilinear, (self.noise, self.dimensions, self.state, self.buckets)

    def learn(self, ngrams: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one epoch on shuffled trigram batches, sharing noise samples within a batch."""
        n_steps = -(-len(ngrams) // _BATCH_TOKENS)
        noise_samples = rng.choice(
            len(self.noise), (n_steps, _NOISE_SAMPLES), p=self.noise
        )
        log_noise = np.log(_NOISE_SAMPLES * self.noise).astype(np.float32)
        shuffled = ngrams.take(rng.permutation(len(ngrams)), axis=0)
        for batch, noise_ids in zip(np.array_split(shuffled, n_steps), noise_samples):
            targets = batch[:, 0] % len(self.noise)
            contexts = batch[:, 1:]
            grad, grad_context = self._gradient(
                targets, contexts, noise_ids, self._bias - log_noise
            )
            _adagrad_step(self._weights, self._squares, grad)
            self._move_buckets(contexts.ravel() // len(self.noise), grad_context)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log of the normalised probability of each trigram's target symbol.

        Much of the work is shared across rows, so a batch of millions costs far less per row than
        a batch of thousands.
        """
        return self.scores(ngrams) - self.log_normalisers(context_keys(ngrams))

    def log_normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log of the softmax normaliser for each key from :func:`context_keys`."""
        codes, distinct = pd.factorize(contexts)
        codes = codes.astype(np.int32)
        n_batches = -(-len(distinct) // _CONTEXTS_PER_BATCH)
        log_norms = [
            log_normalisers(*self._in_parts(batch), self._outputs, self._bias)
            for batch in np.array_split(distinct, n_batches)
        ]
        return np.concatenate(log_norms, dtype=np.float32)[codes]

    def scores(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the unnormalised score (logit) of each trigram's target symbol."""
        logits = np.empty(len(ngrams))
        for start in range(0, len(ngrams), _BATCH_TOKENS):
            batch = ngrams[start : start + _BATCH_TOKENS]
            targets = batch[:, 0] % len(self.noise)
            predicted = self._context_vectors(batch[:, 1:]) @ self._mixing
            scores = np.einsum(
                "ij,ij->i", predicted, self._outputs.take(targets, axis=0)
            )
            logits[start : start + _BATCH_TOKENS] = scores + self._bias[targets]
        return logits

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        buckets, symbols = np.divmod(contexts, len(self.noise))
        vectors = self._inputs.take(symbols, axis=0)
        vectors += self._hashed.take(buckets, axis=0)
        return vectors.reshape(-1, 2 * self.dimensions)

    def _in_parts(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decompose context keys into components, tokens and pairs for :func:`log_normalisers`."""
        components, tokens, pairs = [], [], []
        for shift, projection in zip((32, 0), np.split(self._mixing, 2)):
            token_codes, distinct = pd.factorize(
                (contexts >> shift).astype(np.uint32), sort=True
            )
            pairs.append(
                token_codes.astype(np.int32) + sum(len(prev[0]) for prev in tokens)
            )
            tokens.append([])
            buckets, symbols = np.divmod(distinct, len(self.noise))
            for ids, embeddings in ((buckets, self._hashed), (symbols, self._inputs)):
                component_codes, distinct_ids = pd.factorize(ids)
                tokens[-1].append(component_codes + sum(map(len, components)))
                components.append(embeddings[distinct_ids] @ projection)
        return (
            np.concatenate(components),
            np.concatenate(tokens, axis=1),
            np.stack(pairs),
        )

    def _move_buckets(self, buckets: np.ndarray, grad_context: np.ndarray) -> None:
        """Apply a sparse AdaGrad update to the bucket embeddings used in the batch."""
        positions = np.flatnonzero(buckets > 0)
        codes, active_buckets = pd.factorize(buckets[positions])
        grad = np.zeros((len(active_buckets), self.dimensions), np.float32)
        _add_rows(grad, codes, grad_context.take(positions, axis=0))
        weights = self._hashed.take(active_buckets, axis=0)
        accumulator = self._hashed_squares.take(active_buckets, axis=0)
        _adagrad_step(weights, accumulator, grad)
        _set_rows(self._hashed, active_buckets, weights)
        _set_rows(self._hashed_squares, active_buckets, accumulator)

    def _gradient(
        self,
        targets: np.ndarray,
        contexts: np.ndarray,
        noise_ids: np.ndarray,
        offset: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute gradients of the NCE log-likelihood of ``targets`` against ``noise_ids``.

        Returns the gradient with respect to the dense (non-bucket) weights, and with respect to
        each context token's embedding.
        """
        context_vectors = self._context_vectors(contexts)
        predicted = context_vectors @ self._mixing
        target_emb = self._outputs.take(targets, axis=0)
        noise_emb = self._outputs[noise_ids]
        target_error = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_emb) - offset[targets]
        )[:, None]
        noise_error = _sigmoid(predicted @ noise_emb.T + offset[noise_ids])
        grad_predicted = target_error * target_emb - noise_error @ noise_emb
        grad_context = (grad_predicted @ self._mixing.T).reshape(-1, self.dimensions)

        grad_inputs = np.zeros_like(self._inputs)
        grad_outputs = np.zeros_like(self._outputs)
        grad_bias = np.zeros_like(self._bias)[:, None]
        _add_rows(grad_inputs, contexts.ravel() % len(self.noise), grad_context)
        _add_rows(grad_outputs, targets, target_error * predicted)
        _add_rows(grad_outputs, noise_ids, -noise_error.T @ predicted)
        _add_rows(grad_bias, targets, target_error)
        _add_rows(grad_bias, noise_ids, -noise_error.sum(axis=0))
        grad_projection = context_vectors.T @ grad_predicted
        return (
            np.concatenate(
                [grad_inputs, grad_outputs, grad_projection, grad_bias], axis=None
            ),
            grad_context,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, grad: np.ndarray
) -> None:
    """Apply one AdaGrad update in place, overwriting ``grad``."""
    accumulator += (scale := np.square(grad))
    grad *= _LEARNING_RATE
    grad /= np.sqrt(accumulator, out=scale)
    weights += grad


def _add_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add into rows that may repeat, using flat arrays, where NumPy is much faster."""
    width = matrix.shape[1]
    flat = matrix.ravel()
    values = values.ravel()
    if width % 2 == 0:
        # View float pairs as complex numbers to add two elements per operation.
        width = width // 2
        flat = flat.view(np.complex64)
        values = values.view(np.complex64)
    flat_indices = np.arange(len(flat)).reshape(-1, width).take(row_indices, axis=0)
    np.add.at(flat, flat_indices.ravel(), values)


def _set_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Overwrite each row as one opaque value, which is faster than element-wise assignment."""
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).put(row_indices, values.view(row_dtype))
