"""Quality filtering based on heuristic text metrics and per-language perplexity thresholds.

Garbled text exceeds the upper perplexity threshold, while boilerplate and padding fall below the lower one.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lit,
    ln,
    percentile,
    struct,
    xxhash64,
)

from cindergrid.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    sliced_udf,
    segment_sums,
)
from cindergrid.llm.kneser_ney import NgramModel, model_key, with_perplexity
from cindergrid.llm.rows import with_lookup_column, stored_lookup, text_or_empty
from cindergrid.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the standard deviation of log perplexity, for languages with few or very similar texts.
MIN_DEVIATION = 0.02

# Maps each perplexity column to its lower and upper threshold columns.
THRESHOLD_COLUMNS = {
    "typical_perplexity": ("lowest_perplexity", "highest_perplexity"),
    "perplexity": ("lowest_whole_perplexity", "highest_whole_perplexity"),
}


def _factorize(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Assign integer codes to the distinct values of one column, or to the distinct pairs of two code columns."""
    values = (
        columns[0] if len(columns) == 1 else pa.array(columns[0] << 32 | columns[1])
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _flatten_non_blank(
    lists: pa.ListArray, has_word: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    return (
        lists.flatten().filter(has_word),
        pc.list_parent_indices(lists).filter(has_word).to_numpy(),
    )


def _window_mask(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by the windows at the given start indices."""
    mask = np.zeros(n_words, bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _find_repeat_candidates(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the start indices of windows with a duplicate checksum, a superset of the repeated windows."""
    prefix_sums = np.cumulative_sum(
        pd.util.hash_array(text_indices << 32 | codes), include_initial=True
    )
    checksums = prefix_sums[REPEAT_WINDOW:] - prefix_sums[:-REPEAT_WINDOW]
    return np.flatnonzero(pd.Series(checksums).duplicated(keep=False))


def _repeated_window_mask(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text.

    A checksum rules out most windows. The remaining candidates are compared exactly using prefix doubling.
    """
    codes = _factorize(words)
    starts = _find_repeat_candidates(codes, text_indices)
    candidate_mask = _window_mask(starts, len(words))
    codes = _factorize(text_indices[candidate_mask], codes[candidate_mask])
    width = 1
    while width < REPEAT_WINDOW:
        codes = _factorize(codes[:-width], codes[width:])
        width = 2 * width
    # Words in different texts have different codes, so a window spanning two texts never counts as repeated.
    codes = codes[np.cumsum(candidate_mask)[starts] - 1]
    return _window_mask(starts[np.bincount(codes)[codes] > 1], len(words))


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    splits = pc.ascii_split_whitespace(texts)
    words, word_text_indices = _flatten_non_blank(
        splits, pc.not_equal(splits.flatten(), "")
    )
    n_words = np.bincount(word_text_indices, minlength=len(texts))
    word_offsets = lengths_to_offsets(n_words)

    splits = pc.split_pattern(texts, "\n")
    lines, line_text_indices = _flatten_non_blank(
        splits, pc.match_substring_regex(splits.flatten(), r"[^ \t-\r]")
    )
    _, first_occurrences = np.unique(
        _factorize(line_text_indices, _factorize(lines)), return_index=True
    )

    data, byte_offsets = get_bytes_and_offsets(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    columns = [
        n_words,
        segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        np.diff(symbol_positions.searchsorted(byte_offsets)),
        np.bincount(
            np.delete(line_text_indices, first_occurrences), minlength=len(texts)
        ),
        segment_sums(_repeated_window_mask(words, word_text_indices), word_offsets),
    ]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add heuristic quality metrics for each text, splitting words on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in an 8-gram
    that repeats within the text). ``base_failed`` flags texts with under 20 words or over 30% repeated words.
    """
    fields = ", ".join(f"{name}: bigint" for name in METRIC_COLUMNS)
    metrics = sliced_udf(_compute_text_metrics, f"struct<{fields}>")(text_or_empty())
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return docs.withColumns(
        {name: metrics[name] for name in METRIC_COLUMNS}
    ).withColumn("base_failed", failed)


def _compute_baseline_stats(scored: DataFrame) -> DataFrame:
    """Compute the median and robust deviation of each log perplexity, and the median length, per language model.

    Uses distinct texts that pass the base rules. Values are rounded first so that exact quantiles need only
    a small histogram.
    """

    def compute_robust_stats(score_col: str) -> Column:
        quartiles = percentile(F.round(ln(score_col), 3), [0.25, 0.5, 0.75])
        deviation = greatest(
            (quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_DEVIATION)
        )
        return struct(quartiles[1].alias("center"), deviation.alias("deviation")).alias(
            score_col
        )

    deduplicated = scored.where("NOT base_failed").dropDuplicates(
        ["model", "text_hash"]
    )
    median_chars = expr("exp(median(round(ln(word_chars), 1)))").alias("usual_chars")
    return deduplicated.groupBy(col("model").alias("key")).agg(
        struct(*map(compute_robust_stats, THRESHOLD_COLUMNS), median_chars).alias(
            "value"
        )
    )


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    lower_sigmas: float = 3.0,
    upper_sigmas: float = 3.0,
    full_text_factor: float = 3.0,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, text metrics, both perplexities, their thresholds and ``kept`` for each row.

    A text is kept if it passes the base rules and both perplexities are within their thresholds.
    ``typical_perplexity`` must be between ``lowest_perplexity`` and ``highest_perplexity``, which are
    ``lower_sigmas`` and ``upper_sigmas`` robust standard deviations from the language's median on a log scale.
    The full-text ``perplexity``, which any garbled passage raises, must be between ``lowest_whole_perplexity``
    and ``highest_whole_perplexity``. That range spans ``full_text_factor`` times as many of its own standard
    deviations, to tolerate a quotation or an address.

    The ranges widen for texts shorter than the median, whose scores have higher variance. Thresholds are null
    for languages in which no text passes the base rules. A null ``lang`` is treated as a separate language.
    """
    metrics = with_text_metrics(
        with_perplexity(docs.select("doc_id", "lang", "text"), model)
    )
    keyed = metrics.withColumns({"text_hash": xxhash64("text"), "model": model_key()})
    scored = materialize(keyed.drop("text"), "scored-texts")
    with_baseline = with_lookup_column(
        scored,
        "norm",
        col("model"),
        stored_lookup(_compute_baseline_stats(scored), "perplexity-norms", "key"),
    )
    length_factor = expr("sqrt(greatest(try_divide(norm.usual_chars, word_chars), 1))")
    thresholds = {}
    passes_filters = ~col("base_failed")
    for (score_col, (lower_col, upper_col)), factor in zip(
        THRESHOLD_COLUMNS.items(), (1, full_text_factor)
    ):
        center = col(f"norm.{score_col}.center")
        deviation = col(f"norm.{score_col}.deviation") * length_factor * factor
        thresholds |= {
            lower_col: exp(center - lower_sigmas * deviation),
            upper_col: exp(center + upper_sigmas * deviation),
        }
        passes_filters &= col(score_col).between(col(lower_col), col(upper_col))
    return (
        with_baseline.withColumns(thresholds)
        .withColumn("kept", passes_filters)
        .drop("text_hash", "model", "norm")
    )
