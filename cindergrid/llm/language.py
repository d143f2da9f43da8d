"""Compression-based language identification.

Each language is represented by a raw-content zstandard dictionary of its most common words. A text is compressed
with every dictionary, and the language with the smallest output is predicted. If the runner-up is nearly as
small, the prediction is rejected: the text is too short, mixes languages, or is in an unknown language.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from cindergrid.llm.batches import WorkerSingleton, sliced_udf
from cindergrid.llm.rows import complex_literal, text_or_empty

UNDETERMINED = "und"

# Maximum number of languages per model. Bounds the amount of data collected and broadcast.
MAX_LANGUAGES = 512

# Texts are compressed in chunks of this size. In larger chunks, internal repetition would outweigh dictionary matches.
CHUNK_BYTES = 2048

# Lower levels miss short words, and the highest levels favor matches common to all languages.
COMPRESSION_LEVEL = 6

# Zstandard frame overhead per chunk.
FRAME_BYTES = 9


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, by descending training text count. This order breaks ties."""

    dictionaries: dict[str, bytes]


def train_language_model(
    labelled_docs: DataFrame, sample_size: int = 2000, dictionary_bytes: int = 64 * 1024
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    About ``sample_size`` distinct texts per language are sampled by hash, and their words are ranked by
    document frequency. Duplicate texts count once. Returns an empty model if there are no valid rows.
    """
    valid_docs = labelled_docs.select("lang", text_or_empty().alias("text")).filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    valid_docs = valid_docs.withColumn("text_hash", xxhash64("text"))
    counts = dict(
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text_hash"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    n_texts = complex_literal(counts, "map<string, bigint>")[col("lang")]
    sample = valid_docs.filter(pmod("text_hash", n_texts) < sample_size)
    # Scripts without spaces yield runs of letters instead of words.
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]{1,32}"), 0)
    )
    doc_words = sample.dropDuplicates(["lang", "text_hash"]).select(
        "lang", explode(words).alias("word")
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), xxhash64("word"))
    ranked = (
        doc_words.groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(octet_length("word") + 1).over(rank_window))
    )
    # Put the most common words last, where back-references to them are shortest.
    content = array_join(
        sort_array(collect_list(struct("filled", "word")), asc=False)["word"], " "
    )
    content_by_lang = dict(
        ranked.filter(col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(content)
        .collect()
    )
    languages = sorted(content_by_lang, key=lambda lang: (-counts[lang], lang))
    return LanguageModel(
        {lang: f" {content_by_lang[lang]} ".encode() for lang in languages}
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        zstd_dicts = (
            zstandard.ZstdCompressionDict(words, zstandard.DICT_TYPE_RAWCONTENT)
            for words in dictionaries.values()
        )
        self._languages = list(dictionaries)
        self._compressors = [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, zstd_dict, write_content_size=False
            )
            for zstd_dict in zstd_dicts
        ]

    def classify(self, text: bytes, has_letter: bool) -> tuple[str, float]:
        """Return the language whose dictionary compresses the text best, and its margin over the runner-up."""
        if not (has_letter and self._languages):
            return UNDETERMINED, 0.0
        if len(self._languages) == 1:
            return self._languages[0], 1.0
        text = b" %b " % text.strip()
        chunks = [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) - FRAME_BYTES for chunk in chunks)
            for compressor in self._compressors
        ]
        best, runner_up = sorted(sizes)[:2]
        return self._languages[sizes.index(best)], 1 - best / runner_up


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_accepted`` using only the text, without a shuffle.

    The margin (0 to 1) is the best language's reduction in compressed size relative to the runner-up, or 1 for
    a single-language model. Text is lowercased and only letters are considered. If the text has no letters or
    the model is empty, the prediction is ``und`` with margin 0 and is never accepted.
    """
    classifier = WorkerSingleton(
        docs.sparkSession, model.dictionaries, _LanguageClassifier
    )

    def predict(texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
        ).cast(pa.binary())
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = map(
            classifier.get().classify, normalized.to_pylist(), has_letter.to_pylist()
        )
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
        )

    prediction = sliced_udf(predict, "struct<lang: string, margin: double>")(
        text_or_empty()
    )
    is_accepted = (prediction["margin"] > 0) & (prediction["margin"] >= min_margin)
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "lang_margin": prediction["margin"],
            "lang_accepted": is_accepted,
        }
    )
