"""Byte-level BPE encoding and decoding. The encoder uses a pair occurrence index.

Each task processes its partition a few megabytes of text at a time, storing the distinct words as one linked
list of symbols and indexing the positions of each mergeable pair. Merges are applied in ascending rank order,
each at all of its positions at once, and only the index entries for adjacent pairs are updated.
Token IDs match those of the ``tokenizers`` library, which is used here only for pre-tokenization.
"""

import heapq
import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from cindergrid.llm.batches import WorkerSingleton, lengths_to_offsets, sliced_udf
from cindergrid.llm.rows import text_or_empty
from cindergrid.llm.word_cache import TEXT_SLICE_BYTES, WordCache, read_tokenizer

# Sentinel for positions removed by a merge and for positions beyond either end of a word.
NO_SYMBOL = -1

# Bytes that map to their own code point in byte-level vocabularies. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies."""
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }


class MergeRules:
    """BPE merge rules ``(left, right, merged)``, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = rules
        keys = np.array(
            [*(left << 32 | right for left, right, _ in rules), np.iinfo(np.int64).max]
        )
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


class PairIndex:
    """Stores non-empty words as one linked list of symbols, with pair positions indexed by merge rank.

    Entries invalidated by an adjacent merge stay in the index and are skipped when their rank is applied.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules):
        sentinel = len(symbols)
        self._merges, self._bounds = merges, offsets
        self._symbols = np.append(symbols, np.int32(NO_SYMBOL))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._record(np.arange(sentinel, dtype=np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the resulting symbols and word offsets."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        has_symbol = self._symbols != NO_SYMBOL
        return self._symbols[has_symbol], lengths_to_offsets(has_symbol)[self._bounds]

    def _record(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, NO_SYMBOL
        self._next[positions], self._previous[successors] = successors, positions
        self._record(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of identical symbols, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _load_validated_tokenizer(path: str) -> str:
    text = read_tokenizer(path)
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and byte_alphabet().keys() <= model["vocab"].keys()
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def _build_encoder(text: str) -> WordCache:
    config = json.loads(text)
    vocabulary = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = MergeRules(
        [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
    )

    # Represent each added token as a single-character piece outside the byte alphabet, so it is never merged.
    placeholders = {token: chr(512 + n) for n, token in enumerate(added_tokens)}
    codepoint_to_id = np.zeros(512 + len(added_tokens), np.int32)
    codepoint_to_id[512:] = list(added_tokens.values())
    for character in byte_alphabet():
        codepoint_to_id[ord(character)] = vocabulary[character]
    added_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    ((space_symbol, _),) = pre_tokenize(" ")

    def encode_words(words: list[str]) -> pa.ListArray:
        pieces, word_offsets = [], [0]
        for word in words:
            for part in added_pattern.split(word):
                if part in added_tokens:
                    pieces.append(placeholders[part])
                elif part.isascii() and part.removeprefix(" ").isalpha():
                    pieces.append(part.replace(" ", space_symbol))
                else:
                    pieces += (piece for piece, _ in pre_tokenize(part))
            word_offsets.append(len(pieces))
        symbols = codepoint_to_id[
            np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ]
        ids, piece_offsets = PairIndex(
            symbols, lengths_to_offsets(list(map(len, pieces))), merges
        ).merge_all()
        return pa.ListArray.from_arrays(piece_offsets[word_offsets], ids)

    return WordCache(encode_words, added_tokens)


def _build_decode_table(text: str) -> pa.Array:
    """Build a lookup table from token ID to bytes, with a final empty entry for unknown IDs."""
    config = json.loads(text)
    alphabet = byte_alphabet()
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2))
    return pa.array(
        [
            bytes(map(alphabet.get, t)) if alphabet.keys() >= set(t) else t.encode()
            for t in tokens
        ]
    )


def _decode_token_ids(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    ids = np.minimum(
        id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
        len(decode_table) - 1,
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, decode_table.take(ids)), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column, which is empty for null or empty text.

    Special tokens are not inserted, but any that appear literally in the text map to their own IDs.
    """
    encoder = WorkerSingleton(
        df.sparkSession, _load_validated_tokenizer(tokenizer_path), _build_encoder
    )
    encode_udf = sliced_udf(
        lambda texts: encoder.get().encode(texts), "array<int>", TEXT_SLICE_BYTES
    )
    return df.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    Null lists, null IDs and unknown IDs decode to an empty string. Invalid UTF-8 bytes become U+FFFD.
    """
    decode_table = WorkerSingleton(
        df.sparkSession, _load_validated_tokenizer(tokenizer_path), _build_decode_table
    )
    decode_udf = sliced_udf(
        lambda id_lists: _decode_token_ids(id_lists, decode_table.get()), "string"
    )
    return df.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def round_trip(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass. Chaining ``encode`` and ``decode`` would make Spark encode once per column."""
    codec = WorkerSingleton(
        df.sparkSession,
        _load_validated_tokenizer(tokenizer_path),
        lambda d: (_build_encoder(d), _build_decode_table(d)),
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoder, decode_table = codec.get()
        id_lists = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, _decode_token_ids(id_lists, decode_table)],
            ["token_ids", "decoded"],
        )

    result = sliced_udf(
        encode_and_decode,
        "struct<token_ids: array<int>, decoded: string>",
        TEXT_SLICE_BYTES,
    )(text_or_empty())
    return df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
