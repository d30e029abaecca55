"""Interpolated modified Kneser-Ney word n-gram model, stored in Spark tables.

Word IDs are assigned in order of continuation count (the number of distinct preceding words), so an
ID also determines the word's unigram probability. Texts are stored as ID sequences, from which
higher-order n-grams are counted. Neither the n-grams nor the vocabulary are pruned.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from playtally.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    mix64,
    slice_by_bytes,
)
from playtally.llm.bundles import Dealing, unpack_bundles
from playtally.llm.coded_texts import (
    TOKEN_ID_DTYPE,
    TOKENS_SCHEMA,
    DictionaryEncodedTexts,
    EncodedRun,
    pack_token_ids,
    count_text_bytes,
)
from playtally.llm.frames import configure_session, sanitize_text
from playtally.llm.gram_passes import FIRST_WORD, UNKNOWN, NgramModel, PassSizes
from playtally.llm.kneser_ney import KneserNey, estimate_discounts
from playtally.operators.grouping import aggregate
from playtally.operators.joins import estimate_input_bytes_or_zero
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.sources.scratch import (
    materialize,
    materialize_at,
    new_scratch_path,
    temporary_scratch,
)

# The start and end tokens are invalid UTF-8, so they cannot occur in real text.
_START, _END = TokenizedTexts(pa.array([b"\xff", b"\xfe"])).hashes()
_HASH_SLICE_BYTES = 256 * 1024
_PAIR_SLICE_BYTES = 4 * 1024 * 1024
_PAIR_SHARD_BYTES = 8 * 1024 * 1024
# Texts are shuffled one part at a time, and each part's files are freed before the next.
_PART_BYTES, _MAX_PARTS = 64 * 1024 * 1024, 4


class WordModel:
    """Word n-gram model trained on the ``text`` column of ``trusted_df``.

    Tokenization splits on ASCII whitespace and is case-sensitive. Out-of-vocabulary (OOV) words
    share one token, and their spelling is scored by a byte-level model of the same ``order``,
    trained on the vocabulary. With no training rows, all texts get the same score.
    """

    def __init__(
        self, trusted_df: DataFrame, order: int = 5, pass_sizes: PassSizes = PassSizes()
    ) -> None:
        spark = trusted_df.sparkSession
        model_dir = new_scratch_path(spark, "word-model")
        with temporary_scratch(spark):
            parts = _parts(trusted_df.select(sanitize_text().alias("text")))
            texts = reduce(
                DataFrame.union, (_materialize_with_ids(part) for part in parts)
            )
            text_bytes = count_text_bytes(texts)
            word_lists_dir = new_scratch_path(spark, "word-lists")
            word_lists = []
            counts = _predecessor_counts(texts, text_bytes)
            self._of_word = _word_probabilities(counts)
            self._numbers = materialize_at(
                _assign_word_ids(counts), f"{model_dir}/numbers"
            )
            self._known = self._numbers.count()

            def encode(encoded: DictionaryEncodedTexts) -> DataFrame:
                word_lists.append(
                    materialize_at(
                        encoded.word_lists(), f"{word_lists_dir}/part-{len(word_lists)}"
                    )
                )
                return encoded.look_up(
                    self._numbers, _training_tokens, StructType.fromDDL(TOKENS_SCHEMA)
                )

            training_df = self._in_parts(texts, text_bytes, encode, model_dir)
            words = reduce(DataFrame.union, word_lists).selectExpr(
                "explode(split(words, ' ')) AS text"
            )
            vocabulary = materialize_at(words.distinct(), f"{model_dir}/vocabulary")
        self._spelling = KneserNey(vocabulary, order)
        self._grams = NgramModel(training_df, order, pass_sizes)

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its per-word ``perplexity``, counting the end token as a word.

        An OOV word's probability is divided by the per-byte perplexity of its spelling. This
        penalizes unusual characters but not length, so a long key or URL cannot dominate the score.
        """

        def encode(encoded: DictionaryEncodedTexts) -> DataFrame:
            result_fields = StructType.fromDDL(
                f"{TOKENS_SCHEMA}, n BIGINT, unknown_words STRING"
            )
            schema = StructType([encoded.carried, *result_fields])
            return encoded.look_up(self._numbers, _scoring_tokens, schema)

        passthrough_expr = "struct(* EXCEPT (text)) AS others"
        nested_df = docs.drop("perplexity").selectExpr(
            "doc_id", passthrough_expr, "text"
        )
        output_dir = new_scratch_path(docs.sparkSession, "word-numbers")
        texts = self._in_parts(nested_df, count_text_bytes(docs), encode, output_dir)
        log_probs = self._grams.log_probabilities(texts, self._of_word)
        oov_words = texts.selectExpr("row AS doc_id", "unknown_words AS text").where(
            "text != ''"
        )
        spelling_scores = self._spelling.spellings(oov_words).withColumnRenamed(
            "doc_id", "row"
        )
        perplexity = "exp(-(log_prob + coalesce(spelling, 0)) / n) AS perplexity"
        scored_df = texts.join(log_probs, "row").join(spelling_scores, "row", "left")
        return scored_df.selectExpr("carried.others.*", perplexity)

    def _in_parts(
        self,
        docs: DataFrame,
        text_bytes: int,
        transform: Callable[[DictionaryEncodedTexts], DataFrame],
        output_dir: str,
    ) -> DataFrame:
        """Apply ``transform`` to each part, add a unique ``row`` ID and write to ``output_dir``."""
        paths, parts = [], _parts(docs, text_bytes)
        for part_index, part in enumerate(parts):
            paths.append(f"{output_dir}/part-{part_index}")
            row_id = monotonically_increasing_id() * _MAX_PARTS + part_index
            with temporary_scratch(docs.sparkSession):
                encoded = DictionaryEncodedTexts(
                    part, _hash_tokens, self._known, text_bytes // len(parts)
                )
                materialized_df = materialize_at(
                    transform(encoded).withColumn("row", row_id), paths[-1]
                )
        return docs.sparkSession.read.schema(materialized_df.schema).parquet(*paths)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, with an end token appended to each text."""
    hashes, lengths = [], []
    for text_slice in slice_by_bytes(texts, _HASH_SLICE_BYTES):
        tokens = TokenizedTexts(texts[text_slice])
        hashes.append(np.insert(tokens.hashes(), tokens.bounds[1:], _END))
        lengths.append(np.diff(tokens.bounds) + 1)
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(lengths))


def _part_count(text_bytes: int) -> int:
    return min(max(ceil(text_bytes / _PART_BYTES), 1), _MAX_PARTS)


def _parts(docs: DataFrame, text_bytes: int = 0) -> list[DataFrame]:
    num_parts = _part_count(
        estimate_input_bytes_or_zero(docs) or text_bytes or count_text_bytes(docs)
    )
    return [
        docs.where(f"pmod(hash(text), {num_parts}) = {part}")
        for part in range(num_parts)
    ]


def _materialize_with_ids(texts: DataFrame) -> DataFrame:
    """Materialize ``texts`` with a ``doc_id``, used only to spread duplicates across blocks."""
    return materialize(
        texts.withColumn("doc_id", monotonically_increasing_id()), "texts"
    )


def _predecessor_counts(texts: DataFrame, text_bytes: int) -> DataFrame:
    """Return each word's hash (``key``) and number of distinct preceding words (``count``)."""
    configure_session(texts.sparkSession)
    num_parts = _part_count(text_bytes)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(ceil(text_bytes / num_parts / _PAIR_SHARD_BYTES), parallelism)

    def shard_bigrams(
        part: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in slice_by_bytes(batch["text"], _PAIR_SLICE_BYTES):
                hashes, offsets = _hash_tokens(batch["text"][text_slice])
                previous = np.roll(hashes, 1)
                selected = np.flatnonzero(hashes % num_parts == part)
                previous[offsets[:-1]] = _START
                words = hashes[selected]
                bigrams = mix64(previous[selected]) + words
                unique_indices = np.flatnonzero(~pd.Series(bigrams).duplicated())
                bigrams = bigrams[unique_indices]
                words = words[unique_indices]
                yield Dealing.by_hash(bigrams, num_shards).bundles(
                    pairs=bigrams, words=words
                )

    def count_predecessors(bundles: pa.Table) -> pa.Table:
        is_duplicate = (
            pd.Series(unpack_bundles(bundles["pairs"])).duplicated().to_numpy()
        )
        words = unpack_bundles(bundles["words"])[~is_duplicate]
        return pa.table(list(np.unique(words, return_counts=True)), ["key", "count"])

    counts = []
    bundle_schema = "shard INT, pairs BINARY, words BINARY"
    for part in range(num_parts):
        bundles_df = (
            texts.select("text")
            .coalesce(num_shards)
            .mapInArrow(partial(shard_bigrams, part), bundle_schema)
        )
        grouped = bundles_df.repartitionById(num_shards, "shard").groupBy("shard")
        shard_counts = grouped.applyInArrow(
            count_predecessors, "key BIGINT, count BIGINT"
        )
        counts.append(
            materialize(
                aggregate(shard_counts, ["key"], "sum(count) AS count"), "words"
            )
        )
    return reduce(DataFrame.union, counts)


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Map each word hash (``key``) to an ID (``number``), in descending order of count."""
    sort_keys = counts.selectExpr("-count AS behind", "key")
    chunked_df = RangeChunker(sort_keys, sort_keys.columns).assign(sort_keys)
    return with_preceding_aggregate(
        chunked_df, "ahead", "sum", "1", "behind, key"
    ).selectExpr("key", f"bigint(ahead + {FIRST_WORD}) AS number")


def _word_probabilities(counts: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function mapping word IDs to unigram probabilities from the histogram of counts."""
    histogram = sorted(
        aggregate(counts, ["count"], "count(*) AS words").collect(), reverse=True
    )
    count_values, num_words = np.array(histogram, np.int64).reshape(-1, 2).T
    first_ids = FIRST_WORD + sizes_to_offsets(num_words)
    if first_ids[-1] > np.iinfo(TOKEN_ID_DTYPE).max:
        raise ValueError(
            "the trusted texts have more distinct words than 32 bits can number"
        )
    counts_of_counts = [
        int(num_words[count_values == count].sum()) for count in (1, 2, 3, 4)
    ]
    discounts = np.array([0, *estimate_discounts(counts_of_counts)]).take(
        count_values, mode="clip"
    )
    total = num_words @ count_values
    uniform_mass = num_words @ discounts / (num_words.sum() + 1)
    probs = (
        np.append(uniform_mass, count_values - discounts + uniform_mass) / total
        if total
        else np.ones(1)
    )
    return lambda word_ids: probs[np.searchsorted(first_ids[:-1], word_ids, "right")]


def _training_tokens(run: EncodedRun) -> pa.Table:
    return pa.table(
        {
            "tokens": pack_token_ids(
                run.values.astype(TOKEN_ID_DTYPE)[run.codes], run.bounds
            )
        }
    )


def _scoring_tokens(run: EncodedRun) -> pa.Table:
    """Return each text's ``tokens``, token count ``n`` and space-separated ``unknown_words``."""
    token_ids = run.values.astype(TOKEN_ID_DTYPE)[run.codes]
    oov_indices = np.flatnonzero(token_ids == UNKNOWN)
    oov_words = to_list_array(
        run.words.take(run.codes[oov_indices]), np.searchsorted(oov_indices, run.bounds)
    )
    return pa.table(
        {
            "carried": run.carried,
            "tokens": pack_token_ids(token_ids, run.bounds),
            "n": np.diff(run.bounds),
            "unknown_words": pc.binary_join(oov_words, " "),
        }
    )
