"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into groups of
bounded size, and each group is packed into as few evenly loaded bins as differencing can achieve.
"""

import heapq
import math
import os
import zlib
from bisect import insort
from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from cindergrid.llm.batches import WorkerSingleton, lengths_to_offsets, sliced_udf
from cindergrid.llm.rows import stored_lookup, text_or_empty
from cindergrid.llm.word_cache import TEXT_SLICE_BYTES, WordCache, read_tokenizer
from cindergrid.sources.scratch import materialize_with_metrics

CHUNK_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")

# Tokenizer batch size, in words. Each word's encoding uses about a kilobyte.
WORDS_PER_CALL = 4096


class _WordTokenizer:
    """Batch-encodes individual words into token ids with the ``tokenizers`` library."""

    def __init__(self, definition: str):
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        self._word_ends = [
            token_id
            for token, token_id in self._library.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]

    def __call__(self, words: list[str]) -> pa.ListArray:
        is_alpha = np.array([word.removeprefix(" ").isalpha() for word in words], bool)
        batches = [self._one_by_one([])]
        for mask, encode in ((~is_alpha, self._one_by_one), (is_alpha, self._together)):
            subset = list(compress(words, mask))
            batches += (
                encode(subset[start : start + WORDS_PER_CALL])
                for start in range(0, len(subset), WORDS_PER_CALL)
            )
        return pa.concat_arrays(batches).take(is_alpha.argsort(stable=True).argsort())

    def _one_by_one(self, words: list[str]) -> pa.ListArray:
        encodings = self._library.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as a single string for speed.

        Falls back to per-word encoding if the word boundaries cannot be recovered from end-of-word tokens.
        """
        if self._word_ends:
            ids = self._one_by_one([" ".join(map(str.lstrip, words))]).values
            ends = np.flatnonzero(np.isin(ids, self._word_ends))
            if len(ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, ends + 1), ids)
        return self._one_by_one(words)


def _build_encoder(definition: str) -> WordCache:
    tokenizer = _WordTokenizer(definition)
    return WordCache(tokenizer, tokenizer.added_tokens)


def _load_validated_tokenizer(path: str) -> str:
    definition = read_tokenizer(path)
    pre_tokenizer = Tokenizer.from_str(definition).pre_tokenizer

    def pre_tokenize(*texts: str) -> list[str]:
        return [
            token for text in texts for token, _ in pre_tokenizer.pre_tokenize_str(text)
        ]

    if pre_tokenizer is None or pre_tokenize("one, two.\nthree") != pre_tokenize(
        "one", ",", " two", ".", "\n", "three"
    ):
        raise ValueError(
            f"{path} does not split texts into words, punctuation and white space"
        )
    return definition


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_seq_len: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of at most ``max_seq_len`` tokens.

    Each chunk has a ``doc_id``, a ``start`` offset within the document's ``doc_tokens`` tokens, a ``length``,
    ``token_ids``, and ``ids_crc32`` (the checksum of the ids as little-endian 32-bit integers). Null or empty
    text produces one chunk containing only ``eos_id``. The tokenizer must pre-tokenize text into words,
    punctuation and whitespace.
    """
    if max_seq_len < 1:
        raise ValueError("a sequence must hold a token")
    encoder = WorkerSingleton(
        docs.sparkSession, _load_validated_tokenizer(tokenizer_path), _build_encoder
    )

    def chunk_texts(texts: pa.Array) -> pa.ListArray:
        encoded = encoder.get().encode(texts)
        token_offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], eos_id).astype(
            "<i4", copy=False
        )
        doc_tokens = np.diff(token_offsets).astype(np.int64) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_tokens // max_seq_len))
        doc_idx = np.repeat(np.arange(len(texts)), np.diff(chunk_offsets))
        starts = (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * max_seq_len
        boundaries = np.append(
            lengths_to_offsets(doc_tokens)[doc_idx] + starts, len(ids)
        )
        checksums = np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(boundaries)],
            np.int64,
        )
        columns = [
            starts,
            np.diff(boundaries),
            checksums,
            doc_tokens[doc_idx],
            pa.ListArray.from_arrays(boundaries, ids),
        ]
        return pa.ListArray.from_arrays(
            chunk_offsets,
            pa.StructArray.from_arrays(columns, [*CHUNK_COLUMNS[1:], "token_ids"]),
        )

    chunk_schema = "struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint, token_ids: array<int>>"
    return docs.select(
        "doc_id",
        inline(
            sliced_udf(chunk_texts, f"array<{chunk_schema}>", TEXT_SLICE_BYTES)(
                text_or_empty()
            )
        ),
    )


def karmarkar_karp_partition(
    sizes: Sequence[int], n_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most ``n_bins`` bins, returned as (load, item indices) in ascending order of load.

    Each item starts as its own partial partition. The two partitions with the largest difference between
    their heaviest and lightest bins are merged, pairing the heavy bins of one with the light bins of the
    other, until one partition remains. Empty bins are not stored.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, bins), (_, _, other_bins) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        n_merged = max(len(bins) + len(other_bins) - n_bins, 0)
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(bins[:n_merged], reversed(other_bins[:n_merged]))
        ]
        del bins[:n_merged]
        for new_bin in merged + other_bins[n_merged:]:
            insort(bins, new_bin)
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(heap, (min_load - bins[-1][0], tiebreaker, bins))
    return heap[0][2] if heap else []


def pack_bins(sizes: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items into bins of size ``capacity`` and return the item indices in each bin.

    Starts from the lower bound on the bin count and adds enough bins to hold the overflow until all items fit.
    """
    n_bins = math.ceil(sum(sizes) / capacity)
    while True:
        bins = karmarkar_karp_partition(sizes, n_bins)
        overflow = sum(load - capacity for load, _ in bins if load > capacity)
        if not overflow:
            return [items for _, items in bins]
        n_bins += math.ceil(overflow / capacity)


def pack_chunks(
    chunks: DataFrame, max_seq_len: int, group_pieces: int = 2048
) -> DataFrame:
    """Assign each chunk from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    ``token_ids`` is passed through if present. Sequence ids are unique but not consecutive. Packing is
    deterministic regardless of input partitioning, unless duplicate rows skew a group, in which case that
    group is redistributed by row position.
    """
    columns = [name for name in (*CHUNK_COLUMNS, "token_ids") if name in chunks.columns]
    indexed_chunks = chunks.select(
        *columns, monotonically_increasing_id().alias("piece")
    )
    indexed_chunks, metrics = materialize_with_metrics(
        indexed_chunks,
        "pieces",
        n_pieces=count("*"),
        n_unfit=count_if(~col("length").between(1, max_seq_len)),
    )
    if metrics["n_unfit"]:
        raise ValueError(
            f"{metrics['n_unfit']} pieces are empty or longer than {max_seq_len}"
        )
    n_groups = max(math.ceil(metrics["n_pieces"] / group_pieces), 1)
    key_cols = ["doc_id", "start", "ids_crc32"]
    grouped = indexed_chunks.select(
        "piece",
        "length",
        *key_cols,
        pmod(xxhash64(*key_cols), lit(n_groups)).alias("group"),
    )
    skewed_groups = (
        grouped.groupBy("group").count().filter(col("count") > 2 * group_pieces)
    )
    rehashed_group = when(
        col("count").isNotNull(), pmod(xxhash64("piece"), lit(n_groups))
    )
    grouped = (
        stored_lookup(skewed_groups, "crowded-groups", "group")
        .join(grouped)
        .withColumn("group", coalesce(rehashed_group, "group"))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in (*key_cols, "piece")])
        lengths = group["length"].to_numpy()
        bins = pack_bins(lengths.tolist(), max_seq_len)
        items = np.concatenate(bins)
        items_per_bin = list(map(len, bins))
        token_offsets = lengths_to_offsets(lengths[items])[:-1]
        bin_idx = np.repeat(np.arange(len(bins)), items_per_bin)
        return pa.table(
            {
                "piece": group["piece"].take(items),
                "sequence_id": bin_idx * n_groups + group["group"][0].as_py(),
                "offset": token_offsets
                - token_offsets[lengths_to_offsets(items_per_bin)[bin_idx]],
            }
        )

    assignments = grouped.groupBy("group").applyInArrow(
        pack_group, "piece bigint, sequence_id bigint, offset bigint"
    )
    return (
        stored_lookup(assignments, "places", "piece")
        .join(indexed_chunks)
        .select(*columns, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, max_seq_len: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    Each row has ``token_ids`` padded to ``max_seq_len``, the unpadded ``n_tokens`` and the chunk ``offsets``.
    """
    chunks = sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        chunks, F.sum("length").cast("int").alias("n_tokens")
    )
    padded = concat(
        flatten("pieces.token_ids"),
        array_repeat(lit(pad_id), max_seq_len - col("n_tokens")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
