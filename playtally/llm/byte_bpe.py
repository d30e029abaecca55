"""Byte-level BPE encoding of text batches, cached so that each distinct word is tokenised once."""

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_bytes,
    flatten_lists,
    to_list_array,
    find_indices,
)

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class ByteBpe:
    """Produces the same ids as a ``tokenizers`` definition on whole texts, without special tokens.

    The byte-level pre-tokenizer always splits at a space before a visible character. Texts are split
    there and the words cached. Most words repeat, so little of the text reaches the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_regex_byte_level = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            not is_regex_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
        ):
            raise ValueError(
                "the tokenizer must be byte-level and leave the text as it is"
            )

        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token_id, added in self._tokenizer.get_added_tokens_decoder().items():
            if added.lstrip or added.rstrip or " " in added.content:
                raise ValueError(
                    f"the added token {added.content!r} takes up white space"
                )
            self._token_bytes[token_id] = len(added.content.encode())
            self._opens_word[added.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of ``texts`` and each text's offsets."""
        data, text_offsets = flat_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices[words.indices.to_numpy()])
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == 0x20) & self._opens_word[data[1:]]
        return is_start

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, tokenising and caching any misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = find_indices(self._words, words)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._tokenise(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _tokenise(self, words: pa.Array) -> pa.Array:
        """Tokenise ``words``, concatenating them where safe and splitting the ids by byte length."""
        data, offsets = flat_bytes(words)
        joins_previous = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        joins_previous[::_WORDS_PER_STRING] = False
        strings = (
            to_binary_array(data, offsets[~joins_previous])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            encoding.ids
            for batch in batched(strings, _STRINGS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def byte_bpe(definition: str) -> ByteBpe:
    """Return the per-process encoder for ``definition``, whose word cache is reused across tasks."""
    return ByteBpe(definition)
