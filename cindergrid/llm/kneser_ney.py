"""Per-language byte n-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts every n-gram in the corpus and estimates the model following Chen and Goodman (1998). Working on
bytes requires no vocabulary or tokenizer, and no pruning is applied. A model overfits its training texts,
especially garbled ones, so each language's texts are hashed into two folds. Each text is scored by the model of
the opposite fold, which contains neither the text nor its exact duplicates.

The model is stored so that a log probability is a sum of weights. A context entry holds its log backoff weight,
an n-gram entry holds its log gain over the backoff estimate, and missing entries contribute zero. Entries can
therefore be looked up independently: the most frequent are broadcast as a sorted array of hashes, and any that
exceed the broadcast limit are added with a join. Those entries are rare, so the join has no hot keys.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cindergrid.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    get_bytes_and_offsets,
    sliced_udf,
    iter_slices_by_key,
    segment_sums,
)
from cindergrid.llm.rows import (
    with_lookup_column,
    unused_column_name,
    stored_lookup,
    text_or_empty,
)
from cindergrid.settings import BROADCAST_BYTES
from cindergrid.sources.scratch import materialize

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"
N_SYMBOLS = 256

# An n-gram is packed into up to seven bytes of an int64. The eighth byte encodes its length and a context flag.
MAX_ORDER = 7

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Number of equal-length segments each text is split into for scoring.
N_SEGMENTS = 9

# Memory used per entry while collecting and sorting.
ENTRY_BYTES = 32

# Bytes of text per single-language slice. Each byte expands to several numbers in memory.
TEXT_SLICE_BYTES = 1024**2

# Bytes of text grouped by language at a time. Grouping does not copy the text.
GROUPED_SLICE_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class NgramModel:
    """``entries`` is a materialized table of ``key``, ``weight`` and ``tier`` (log2 of the entry's frequency)."""

    entries: DataFrame
    order: int


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _key_tag(order: int, is_context: bool) -> int:
    return (2 * order + is_context) << 8 * MAX_ORDER


def model_key(own_half: bool = False) -> Column:
    """Return a hash of the row's language and its scoring fold, or its training fold if ``own_half`` is true."""
    return xxhash64("lang", (xxhash64("text") < 0) == own_half)


def _iter_ngrams(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (language hash, row indices, n-gram ending at each symbol, row offsets) per single-language slice.

    Texts in the same language share most n-grams, so these slices have far fewer distinct n-grams than mixed ones.
    """
    for language, row_indices in iter_slices_by_key(texts, languages, TEXT_SLICE_BYTES):
        padded = pc.binary_join_element_wise(
            BEGIN * MAX_ORDER, texts.take(row_indices).cast(pa.binary()), END, b""
        )
        data, offsets = get_bytes_and_offsets(padded)
        windows = np.ndarray(len(data) - MAX_ORDER, ">i8", data, strides=1)
        ngrams = (windows & _byte_mask(order))[data[MAX_ORDER:] != BEGIN[0]]
        yield language, row_indices, ngrams, lengths_to_offsets(
            np.diff(offsets) - MAX_ORDER
        )


def _segment_offsets(text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split each text into ``N_SEGMENTS`` segments."""
    starts = (
        text_offsets[:-1, None]
        + np.diff(text_offsets)[:, None] * np.arange(N_SEGMENTS) // N_SEGMENTS
    )
    return np.append(starts, text_offsets[-1])


def _keys(language: int, ngrams: np.ndarray, length: int) -> list[np.ndarray]:
    """Return the lookup keys for the n-grams' suffixes of the given length and for their contexts.

    Summing their weights over all lengths gives the log probability relative to a uniform distribution.
    """
    suffixes = ngrams & _byte_mask(length)
    return [
        (suffixes | _key_tag(length, False)) ^ language,
        (suffixes >> 8 | _key_tag(length, True)) ^ language,
    ]


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return every ``gram`` of each ``length`` with its ``frequency`` and Kneser-Ney ``count``.

    Below the highest order, ``count`` is the continuation count: the number of distinct preceding symbols. Each
    order is materialized before the next lower one is derived, so the partial counts are aggregated only once.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_language = defaultdict(list)
            for language, _, ngrams, _ in _iter_ngrams(
                batch["text"], batch["language"], order
            ):
                counts_by_language[language].append(
                    np.unique(ngrams, return_counts=True)
                )
            for language, partial_counts in counts_by_language.items():
                ngrams, counts = np.concatenate(partial_counts, axis=1)
                sort_indices = ngrams.argsort(stable=True)
                starts = np.flatnonzero(np.diff(ngrams[sort_indices], prepend=-1))
                totals = {
                    "gram": ngrams[sort_indices[starts]],
                    "n": np.add.reduceat(counts[sort_indices], starts),
                }
                yield pa.record_batch(
                    {"language": np.full(len(starts), language)} | totals
                )

    texts = docs.select(
        text_or_empty().alias("text"), model_key(own_half=True).alias("language")
    )
    level = texts.mapInArrow(
        count_partition, "language bigint, gram bigint, n bigint"
    ).groupBy("language", "gram")
    level = materialize(level.agg(F.sum("n").alias("frequency")), "ngram-counts")
    levels = [level.withColumns({"count": col("frequency"), "length": lit(order)})]
    for length in range(order - 1, 0, -1):
        level = levels[-1].groupBy(
            "language", col("gram").bitwiseAND(_byte_mask(length)).alias("gram")
        )
        level = level.agg(
            F.sum("frequency").alias("frequency"), F.count("*").alias("count")
        )
        levels.append(
            materialize(level, "ngram-counts").withColumn("length", lit(length))
        )
    return reduce(DataFrame.union, levels)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of 1, 2 and 3+ per language and n-gram length."""
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(n[1], n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * ratio * try_divide(n[count + 1], n[count])
        for count in (1, 2, 3)
    ]
    discounts = when(
        (least(*n.values()) > 0) & (least(*estimates) > 0), array(*estimates)
    )
    fallback = lit(list(FALLBACK_DISCOUNTS))
    return counts.groupBy("language", "length").agg(
        discounts.otherwise(fallback).alias("discounts")
    )


def train_model(docs: DataFrame, order: int = 5) -> NgramModel:
    """Train on the full ``text`` of every document. Each ``lang``, including null, is modelled separately."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    counts = _count_ngrams(docs, order)
    discounted = stored_lookup(
        _estimate_discounts(counts), "discounts", "language", "length"
    ).join(counts)
    discounted = discounted.withColumns(
        {
            "discount": expr("discounts[int(least(count, 3)) - 1]"),
            "context": shiftright("gram", 8),
        }
    )
    # Skew is bounded: each context has at most one row per symbol, as does each suffix in the joins below.
    context_window = Window.partitionBy("language", "length", "context")
    context_total = F.sum("count").over(context_window)
    discounted_probs = discounted.select(
        "language",
        "length",
        "gram",
        "frequency",
        ((col("count") - col("discount")) / context_total).alias("share"),
        (F.sum("discount").over(context_window) / context_total).alias("backoff"),
        when(
            col("gram") == F.min("gram").over(context_window),
            F.sum("frequency").over(context_window),
        ).alias("context_frequency"),
    )

    def to_entries(
        df: DataFrame, ngram_sql: str, tag: int, weight_sql: str, freq_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"({ngram_sql} | {tag}) ^ language AS key",
            f"ln({weight_sql}) AS weight",
            f"int(log2({freq_col})) AS tier",
        )

    entry_dfs, lower_order_probs = [], None
    for length in range(1, order + 1):
        level = materialize(
            discounted_probs.filter(col("length") == length), "ngram-shares"
        )
        contexts = level.filter("context_frequency IS NOT NULL")
        entry_dfs.append(
            to_entries(
                contexts,
                "shiftright(gram, 8)",
                _key_tag(length, True),
                "backoff",
                "context_frequency",
            )
        )
        if lower_order_probs is None:
            level = level.withColumn("lower", lit(1 / N_SYMBOLS))
        else:
            level = level.withColumn(
                "suffix", expr(f"gram & {_byte_mask(length - 1)}")
            ).join(lower_order_probs, ["language", "suffix"])
        entry_dfs.append(
            to_entries(
                level,
                "gram",
                _key_tag(length, False),
                "1 + share / (backoff * lower)",
                "frequency",
            )
        )
        lower_order_probs = level.selectExpr(
            "language", "gram AS suffix", "share + backoff * lower AS lower"
        )
    return NgramModel(
        materialize(reduce(DataFrame.union, entry_dfs), "ngram-model"), order
    )


class _WeightTable:
    """Lookup table of sorted keys and weights. A trailing sentinel key keeps binary search results in bounds."""

    def __init__(self, arrays: tuple[np.ndarray, np.ndarray]):
        self._keys, self._values = arrays

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self._keys[self._keys.searchsorted(keys)] == keys

    def _weights(self, keys: np.ndarray) -> np.ndarray:
        indices = self._keys.searchsorted(keys)
        return self._values[indices] * (self._keys[indices] == keys)

    def totals(self, language: int, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Sum each n-gram's weights up to ``length``. Each distinct suffix is looked up once, in sorted order."""
        encoded = pa.array(ngrams & _byte_mask(length)).dictionary_encode()
        sort_indices = encoded.dictionary.to_numpy().argsort()
        suffixes = encoded.dictionary.to_numpy()[sort_indices]
        totals = np.empty(len(suffixes))
        totals[sort_indices] = np.add(
            *map(self._weights, _keys(language, suffixes, length)), dtype=np.float64
        )
        if length > 1:
            totals[sort_indices] += self.totals(language, suffixes, length - 1)
        return totals.take(encoded.indices.to_numpy())


def _collect_sorted_arrays(entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded number of entries into sorted arrays, one key range at a time to keep copies small."""
    size, offset = entries.count() + 1, 0
    keys = np.full(size, np.iinfo(np.int64).max)
    weights = np.zeros(size, np.float32)
    for top_bits in range(-4, 4):
        chunk = entries.filter(shiftright("key", 61) == top_bits).selectExpr(
            "key", "float(weight) AS weight"
        )
        chunk = chunk.toArrow().sort_by("key")
        keys[offset : offset + len(chunk)], weights[offset : offset + len(chunk)] = (
            chunk["key"],
            chunk["weight"],
        )
        offset += len(chunk)
        pa.default_memory_pool().release_unused()
    return keys, weights


def _split_model_for_broadcast(
    model: NgramModel,
) -> tuple[WorkerSingleton, DataFrame | None]:
    """Return a weight table of the top tiers that fit the broadcast limit, and the remaining entries, if any."""
    spark = model.entries.sparkSession
    capacity = BROADCAST_BYTES.get(spark) // ENTRY_BYTES
    cutoff_tier = -1
    for tier, n_entries in sorted(
        model.entries.groupBy("tier").count().collect(), reverse=True
    ):
        capacity -= n_entries
        if capacity < 0:
            cutoff_tier = tier
            break
    weight_table = WorkerSingleton(
        spark,
        _collect_sorted_arrays(model.entries.filter(col("tier") > cutoff_tier)),
        _WeightTable,
    )
    return weight_table, (
        model.entries.filter(col("tier") <= cutoff_tier) if cutoff_tier >= 0 else None
    )


def _sum_rare_weights(
    docs: DataFrame, weight_table: WorkerSingleton, rare_entries: DataFrame, order: int
) -> DataFrame:
    """Sum the non-broadcast weights per segment into ``value``, with a hash of language and text as ``key``."""

    def count_missing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, row_indices, ngrams, offsets in _iter_ngrams(
                batch["text"], batch["language"], order
            ):
                doc_keys = batch["owner"].to_numpy()[row_indices]
                segment_ids = np.repeat(
                    np.arange(len(row_indices) * N_SEGMENTS),
                    np.diff(_segment_offsets(offsets)),
                )
                for keys in (
                    keys
                    for length in range(order)
                    for keys in _keys(language, ngrams, length + 1)
                ):
                    # Duplicate texts share a document key, so count per row and deduplicate afterwards.
                    missing = pa.table({"place": segment_ids, "key": keys}).filter(
                        ~weight_table.get().holds(keys)
                    )
                    counts = missing.group_by(["place", "key"]).aggregate(
                        [([], "count_all")]
                    )
                    row, segment = np.divmod(counts["place"].to_numpy(), N_SEGMENTS)
                    columns = {
                        "owner": doc_keys[row],
                        "part": segment,
                        "key": counts["key"],
                        "n": counts["count_all"],
                    }
                    yield from pa.table(columns).to_batches()

    texts = docs.select(
        xxhash64("lang", "text").alias("owner"),
        text_or_empty().alias("text"),
        model_key().alias("language"),
    )
    missing_keys = texts.mapInArrow(
        count_missing_keys, "owner bigint, part bigint, key bigint, n bigint"
    ).distinct()
    totals = array(
        *(
            expr(f"sum(if(part = {segment}, n * weight, 0))")
            for segment in range(N_SEGMENTS)
        )
    )
    return (
        missing_keys.join(rare_entries, "key")
        .groupBy("owner")
        .agg(totals)
        .toDF("key", "value")
    )


def with_perplexity(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add each text's per-byte ``perplexity``, end marker included. It is 256 if its model has no training data.

    ``typical_perplexity`` is the median across segments, which is robust to outliers such as quotations or addresses.
    """
    weight_table, rare_entries = _split_model_for_broadcast(model)
    order = model.order

    def sum_broadcast_weights(texts: pa.Array, languages: pa.Array) -> pa.StructArray:
        totals = np.zeros((len(texts), N_SEGMENTS))
        for language, row_indices, ngrams, offsets in _iter_ngrams(
            texts, languages, order
        ):
            sums = segment_sums(
                weight_table.get().totals(language, ngrams, order),
                _segment_offsets(offsets),
                np.float64,
            )
            totals[row_indices] = sums.reshape(-1, N_SEGMENTS)
        segment_weights = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_SEGMENTS, totals.ravel()
        )
        # Count symbols in the UDF because Spark would revalidate the whole text each time the count is referenced.
        n_symbols = pc.add(pc.binary_length(texts).cast(pa.int64()), 1)
        return pa.StructArray.from_arrays(
            [segment_weights, n_symbols], ["weights", "n"]
        )

    tmp_col = unused_column_name(docs)
    stats_udf = sliced_udf(
        sum_broadcast_weights,
        "struct<weights: array<double>, n: bigint>",
        GROUPED_SLICE_BYTES,
    )
    stats = stats_udf(text_or_empty(), model_key())
    if rare_entries is not None:
        rare_lookup = stored_lookup(
            _sum_rare_weights(docs, weight_table, rare_entries, order),
            "rare-weights",
            "key",
            weight=lit(2),
        )
        docs = with_lookup_column(docs, tmp_col, xxhash64("lang", "text"), rare_lookup)
        rare_weights = coalesce(tmp_col, array())
        weights = zip_with(
            stats["weights"],
            rare_weights,
            lambda frequent, rare: frequent + zeroifnull(rare),
        )
        stats = struct(weights.alias("weights"), stats["n"].alias("n"))
    segment_size = f"{tmp_col}.n * (part + 1) DIV {N_SEGMENTS} - {tmp_col}.n * part DIV {N_SEGMENTS}"
    sorted_means = f"sort_array(array_compact(transform({tmp_col}.weights, (total, part) -> try_divide(total, {segment_size}))))"
    mean_weight_exprs = {
        "perplexity": f"aggregate({tmp_col}.weights, 0D, (total, more) -> total + more) / {tmp_col}.n",
        "typical_perplexity": f"{sorted_means}[int(least({tmp_col}.n, {N_SEGMENTS}) DIV 2)]",
    }
    scores = {
        col_name: N_SYMBOLS * exp(-expr(mean))
        for col_name, mean in mean_weight_exprs.items()
    }
    return docs.withColumn(tmp_col, stats).withColumns(scores).drop(tmp_col)
