"""Document scoring with a log-bilinear language model trained on a full corpus in Spark.

The network predicts a *symbol*: either a frequent word from the shortlist, or a class of other
words that share a frequency band and suffix hash. A class's probability is divided among its words
in proportion to their smoothed corpus counts. These words also have a context embedding selected
by their full hash. This keeps the network a fixed size, while the counts table covers every word
and stays distributed.

Scoring cost is dominated by the softmax normaliser of each two-token context. Contexts are
partitioned over a square grid with one token per axis, so each is normalised once for the whole
corpus, in a cell that needs only a small subset of the context embeddings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, percentile, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from playtally.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    mix64,
    reduce_segments,
)
from playtally.llm.bundles import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    Dealing,
    with_run_keys,
    replies,
    unpack_bundles,
    join_responses,
)
from playtally.llm.coded_texts import (
    TOKENS_SCHEMA,
    DictionaryEncodedTexts,
    EncodedRun,
    pack_token_ids,
    unpack_token_ids,
    count_tokens,
    compute_word_keys,
)
from playtally.llm.frames import record_batch
from playtally.llm.log_bilinear import LogBilinear, context_keys, trigrams
from playtally.sources.scratch import (
    materialize,
    materialize_at,
    new_scratch_path,
    temporary_scratch,
)

_END_KEY = 0
_ENDINGS = 256
_STATE_CHUNKS = 64
_RUN_BYTES = 6 * 1024 * 1024
_TOKENS_PER_CELL = 4_000_000
_RESULTS = "n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class ScoringSettings:
    """Network size and training hyperparameters."""

    shortlist: int = 1792
    dimensions: int = 24
    # Training rounds. In each, tasks train on one split of the corpus and average their weights.
    averagings: int = 3
    # Additive smoothing for the count of every known token and of the shared unknown token.
    smoothing: float = 0.1
    # For words outside the shortlist: the number of frequency bands (with roughly equal token
    # counts) and of hashed context embeddings.
    bands: int = 4
    context_buckets: int = 65_536


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by an end token, and the per-text offsets.

    The lowest byte of each hash is a hash of the word's suffix.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    penultimate = np.maximum(words.ends - 2, words.starts)
    suffix_hash = mix64(
        256 * words.data[penultimate].astype(np.int64) + words.data[words.ends - 1]
    )
    keys = (words.hashes() * _ENDINGS + suffix_hash % _ENDINGS).view(np.int64)
    terminated_keys = np.insert(keys, words.bounds[1:], _END_KEY)
    return terminated_keys, words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class _Vocabulary:
    """Maps words to symbols, with word classes numbered before the shortlist.

    ``edges`` holds the upper count bounds of the frequency bands.
    """

    shortlist: pa.Array
    edges: list[int]
    buckets: int

    @property
    def classes(self) -> int:
        return _ENDINGS * (len(self.edges) + 1)

    @property
    def symbols(self) -> int:
        return self.classes + len(self.shortlist)

    def class_of(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _ENDINGS * np.searchsorted(self.edges, counts) + keys % _ENDINGS

    def tokens(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the network's token id for each word, or 0 for unknown words."""
        keys = compute_word_keys(_hash_tokens, words)
        rank = pc.index_in(keys, self.shortlist).fill_null(-1).to_numpy()
        rare_ids = self.class_of(keys, counts) + self.symbols * (
            1 + keys // _ENDINGS % self.buckets
        )
        tokens = np.where(
            rank >= 0, self.classes + rank, np.where(counts > 0, rare_ids, 0)
        )
        return pa.array(tokens, pa.int32()).to_numpy()


def _band_edges(counts: DataFrame, n_bands: int) -> list[int]:
    quantiles = lit([band / n_bands for band in range(1, n_bands + 1)])
    edges = counts.select(percentile("count", quantiles, col("count"))).first()[0] or []
    return sorted(set(map(int, edges)))[:-1]


def _trigrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build trigrams, left-padding each text with the end symbol that terminates every text."""
    return trigrams(symbols, offsets, boundary=symbols[-1])


def _unpack_contexts(run: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context key and the per-text offsets for a ``texts, tokens`` row."""
    offsets = sizes_to_offsets(run["texts"][0].values.field("n_tokens").to_numpy())
    tokens, _ = unpack_token_ids(run["tokens"].combine_chunks())
    return context_keys(_trigrams(tokens, offsets)), offsets


def _partition_over_grid(
    contexts: np.ndarray, n_symbols: int, grid_size: int
) -> Dealing:
    """Assign contexts to grid cells by each token's hash bucket, or its symbol if it has none."""
    tokens = contexts.view(np.uint32)
    coords = np.where(tokens < n_symbols, tokens, tokens // n_symbols) % grid_size
    return Dealing(coords[::2] * grid_size + coords[1::2])


class CorpusModel:
    """A language model trained on the ``text`` of all rows in ``train_docs``.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Null
    text is treated as empty and yields only the end token. Rows are not deduplicated. With no
    training rows, every token maps to the unknown token and has probability 1.
    """

    def __init__(
        self, train_docs: DataFrame, settings: ScoringSettings = ScoringSettings()
    ) -> None:
        self._smoothing = settings.smoothing
        spark = train_docs.sparkSession
        train_docs = train_docs.selectExpr(
            "doc_id", "xxhash64(text) AS text_hash", "text"
        )
        counts_path = new_scratch_path(spark, "token-counts")
        with temporary_scratch(spark):
            tokens_path = new_scratch_path(spark, "tokens")
            with temporary_scratch(spark):
                encoded = DictionaryEncodedTexts(train_docs, _hash_tokens)
                self._counts = materialize_at(encoded.counts(), counts_path)
                self._start_from_counts(settings)
                texts = materialize_at(self._encoded(encoded), tokens_path)
            for split in range(settings.averagings):
                self._learn(
                    texts.where(f"pmod(text_hash, {settings.averagings}) = {split}")
                )

    def _start_from_counts(self, settings: ScoringSettings) -> None:
        """Build the vocabulary and initialise the network from the token counts."""
        top_words = self._counts.orderBy(desc("count"), "key").take(settings.shortlist)
        top_words = np.array(top_words, np.int64).reshape(-1, 2)
        rare_words = self._counts.where(~col("key").isin(top_words[:, 0].tolist()))
        edges = _band_edges(rare_words, settings.bands)
        vocabulary = _Vocabulary(
            pa.array(top_words[:, 0]), edges, settings.context_buckets
        )
        self._vocabulary = vocabulary

        # Total and distinct token counts per symbol. The unknown token is in the first class.
        stats = np.zeros((vocabulary.symbols, 2), np.int64)
        band = sum((col("count") > edge).cast("int") for edge in edges)
        by_class = rare_words.groupBy(pmod("key", lit(_ENDINGS)) + _ENDINGS * band)
        for symbol, *class_stats in by_class.agg(F.sum("count"), count("*")).collect():
            stats[symbol] = class_stats
        stats[vocabulary.classes :, 0], stats[vocabulary.classes :, 1] = (
            top_words[:, 1],
            1,
        )
        stats[0, 1] += 1
        self.train_tokens = int(stats[:, 0].sum())
        self._mass = stats[:, 0] + self._smoothing * stats[:, 1]

        # An empty class must never be predicted, but still needs a finite score.
        noise = np.maximum(self._mass / self._mass.sum(), 1e-20)
        self._network = LogBilinear(
            noise, settings.dimensions, buckets=settings.context_buckets
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, dropping ``text`` and adding or replacing these columns.

        - ``n_tokens``, ``n_known``: the text's token count, and how many were seen in training.
        - ``train_tokens``: the total number of training tokens.
        - ``base_score``: the text's log10 probability under the smoothed unigram counts.
        - ``score``: its log10 probability under the model.
        """
        spark = docs.sparkSession
        result_schema = StructType.fromDDL(_RESULTS)
        docs = docs.drop(*result_schema.names)
        runs_path = new_scratch_path(spark, "scored-runs")
        with temporary_scratch(spark):
            encoded = DictionaryEncodedTexts(
                docs, _hash_tokens, self._counts.count(), run_bytes=_RUN_BYTES
            )
            runs = materialize_at(self._unnormalised(encoded, result_schema), runs_path)
        return self._normalised(runs, encoded.blocks).select(
            "carried.*", *result_schema.names
        )

    def _unnormalised(
        self, encoded: DictionaryEncodedTexts, result_schema: StructType
    ) -> DataFrame:
        """Return one row per run, with unnormalised results in ``texts`` and packed ``tokens``."""
        network = self._network
        vocabulary = self._vocabulary
        mass = self._mass
        smoothing = self._smoothing
        train_tokens = self.train_tokens

        def score_run(run: EncodedRun) -> pa.Table:
            codes = run.codes
            offsets = run.bounds
            counts = run.values
            word_tokens = vocabulary.tokens(run.words, counts)
            tokens = word_tokens[codes]
            log_counts = np.log10(counts + smoothing)
            logit_sums = reduce_segments(
                network.scores(_trigrams(tokens, offsets)), offsets
            )
            word_log_probs = log_counts - np.log10(
                mass[word_tokens % vocabulary.symbols]
            )
            columns = {
                "n_tokens": np.diff(offsets),
                "n_known": reduce_segments((counts > 0)[codes], offsets),
                "train_tokens": np.full(len(offsets) - 1, train_tokens),
                "base_score": reduce_segments(
                    (log_counts - np.log10(mass.sum()))[codes], offsets
                ),
                "score": logit_sums / np.log(10)
                + reduce_segments(word_log_probs[codes], offsets),
            }
            texts = record_batch(columns, to_arrow_schema(result_schema))
            texts = texts.add_column(0, "carried", run.carried).to_struct_array()
            row = [
                pack_token_ids(tokens, offsets[[0, -1]]),
                to_list_array(texts, sizes_to_offsets([len(texts)])),
            ]
            return with_run_keys(
                pa.table(row, ["tokens", "texts"]), run.block, run.number
            )

        schema = StructType.fromDDL(f"block INT, run INT, {TOKENS_SCHEMA}")
        schema.add("texts", ArrayType(StructType([encoded.carried, *result_schema])))
        return encoded.look_up(self._counts, score_run, schema)

    def _normalised(self, runs: DataFrame, n_blocks: int) -> DataFrame:
        """Return the ``texts`` of materialized runs, subtracting log normalisers from ``score``."""
        network = self._network
        n_symbols = self._vocabulary.symbols
        parallelism = runs.sparkSession.sparkContext.defaultParallelism
        grid_size = ceil(sqrt(max(count_tokens(runs) / _TOKENS_PER_CELL, parallelism)))

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in (
                pa.table(batch[i : i + 1])
                for batch in batches
                for i in range(len(batch))
            ):
                distinct = pd.unique(_unpack_contexts(run)[0])
                bundles = pa.table(
                    _partition_over_grid(distinct, n_symbols, grid_size).bundles(
                        keys=distinct
                    )
                )
                block, run_number = (run[name][0].as_py() for name in ("block", "run"))
                yield from with_run_keys(bundles, block, run_number).to_batches()

        def compute_normalisers(requests: pa.Table) -> pa.Table:
            return replies(
                requests, network.log_normalisers(unpack_bundles(requests["keys"]))
            )

        def normalise_scores(run: pa.Table, responses: pa.ChunkedArray) -> pa.Table:
            contexts, offsets = _unpack_contexts(run)
            codes, distinct = pd.factorize(contexts)
            log_norms = _partition_over_grid(distinct, n_symbols, grid_size).restored(
                unpack_bundles(responses, np.float32)
            )
            texts = pa.Table.from_struct_array(run["texts"][0].values)
            text_log_norms = reduce_segments(
                log_norms.astype(float)[codes], offsets
            ) / np.log(10)
            score = pc.subtract(texts["score"], text_log_norms)
            return texts.drop_columns("score").append_column("score", score)

        shards = (
            runs.mapInArrow(build_requests, REQUEST_SCHEMA)
            .repartitionById(grid_size**2, "shard")
            .groupBy("shard")
        )
        schema = runs.schema["texts"].dataType.elementType
        return join_responses(
            runs,
            shards.applyInArrow(compute_normalisers, RESPONSE_SCHEMA),
            n_blocks,
            normalise_scores,
            schema,
        )

    def _encoded(self, encoded: DictionaryEncodedTexts) -> DataFrame:
        """Return ``text_hash, tokens`` rows, with each text encoded as the network's token ids."""
        vocabulary = self._vocabulary

        def encode_run(run: EncodedRun) -> pa.Table:
            tokens = pack_token_ids(
                vocabulary.tokens(run.words, run.values)[run.codes], run.bounds
            )
            return pa.table(
                {"text_hash": run.carried.field("text_hash"), "tokens": tokens}
            )

        return encoded.look_up(
            self._counts,
            encode_run,
            StructType.fromDDL(f"text_hash LONG, {TOKENS_SCHEMA}"),
        )

    def _learn(self, texts: DataFrame) -> None:
        """Train a model replica per partition and average the replicas, weighted by token count."""
        initial = self._network

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = LogBilinear(
                initial.noise, initial.dimensions, initial.state, initial.buckets
            )
            n_tokens = 0
            for batch in batches:
                ngrams = _trigrams(*unpack_token_ids(batch["tokens"])).view(np.int32)
                network.learn(ngrams, np.random.default_rng(ngrams.sum()))
                n_tokens += len(ngrams)
            if n_tokens:
                chunk_offsets = np.linspace(
                    0, len(network.state), _STATE_CHUNKS + 1
                ).astype(int)
                yield pa.record_batch(
                    {
                        "chunk": chunk_offsets[:-1],
                        "tokens": np.full(_STATE_CHUNKS, float(n_tokens)),
                        "state": to_list_array(network.state, chunk_offsets),
                    }
                )

        replicas = texts.mapInArrow(
            train_partition, "chunk BIGINT, tokens DOUBLE, state ARRAY<FLOAT>"
        )
        mean = vector_to_array(
            Summarizer.mean(array_to_vector(col("state")), col("tokens"))
        )
        # Repartition first to shuffle replicas as floats, half the size of partial means.
        # Materializing the result releases the shuffle files.
        averaged = (
            replicas.repartition("chunk").groupBy("chunk").agg(mean.alias("state"))
        )
        averaged = materialize(averaged, "state").toArrow().sort_by("chunk")
        if len(averaged):
            state, _ = flatten_lists(averaged["state"].combine_chunks())
            self._network = LogBilinear(
                initial.noise, initial.dimensions, state, initial.buckets
            )
