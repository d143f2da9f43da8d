"""A tokenization cache that encodes each distinct word once instead of at every occurrence."""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cindergrid.llm.batches import concat_list_segments, get_bytes_and_offsets

# Bytes of text tokenized per slice. Larger slices have a lower proportion of distinct words.
TEXT_SLICE_BYTES = 8 * 1024**2

# Bytes of words and token ids that a worker caches across slices.
CACHE_BYTES = 40 * 1024**2

SPACE, LINE_FEED = b" \n"

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Punctuation that is split from the end of a word.
PUNCTUATION = b",.!?;:"


def _table(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON. A bare file name is resolved against the TOKENIZER_DIR environment variable."""
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(directory, path).read_text(encoding="utf-8")


class WordCache:
    """Encodes texts with a tokenizer that pre-tokenizes them into words, punctuation and whitespace.

    Texts are split only where such a tokenizer would split regardless of context: before a word's leading
    space, between a letter and a punctuation mark, and around an isolated line feed. Added tokens are never
    split. ``encode_words`` takes the distinct uncached words, leading space included, and returns their token ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        added_tokens: Iterable[str],
    ):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        added_bytes = [token.encode() for token in added_tokens]
        self._starts_word = _table(
            set(range(SPACE + 1, 256))
            - set(UNICODE_SPACE_LEAD_BYTES)
            - {token[0] for token in added_bytes}
        )
        self._is_mark = _table(set(PUNCTUATION).difference(*added_bytes))
        self._is_letter = _table(string.ascii_letters.encode())
        self._is_visible = _table(range(SPACE + 1, 0x7F))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        newlines = 1 + np.flatnonzero(data[1:-1] == LINE_FEED)
        punctuation = 1 + np.flatnonzero(self._is_mark[data[1:]])
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[punctuation] = self._is_letter[data[punctuation - 1]]
        isolated_newlines = newlines[
            self._is_visible[data[newlines - 1]] & self._is_letter[data[newlines + 1]]
        ]
        is_boundary[isolated_newlines] = is_boundary[isolated_newlines + 1] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        return concat_list_segments(
            self._ids_of(words.dictionary).take(words.indices),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the slice's words, so the hash table is built on the smaller side.
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        token_ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.to_pylist())]
        )
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)
