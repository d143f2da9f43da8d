"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cindergrid.llm.language import identify_languages, train_language_model
from cindergrid.llm.line_dedup import remove_duplicate_lines
from cindergrid.llm.packing import tokenize_and_chunk, pack_chunks
from cindergrid.llm.personal_data import sanitise
from cindergrid.llm.queries import (
    END_ID,
    MAX_BIT_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    WORD_TOKENIZER,
    read_documents,
)
from cindergrid.llm.simhash import drop_near_duplicates
from cindergrid.sources.scratch import materialize


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all non-text columns in ``original`` so that operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("original")
    )


def _restore_original_columns(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from ``original``, keeping the operator's output text."""
    return wrapped_df.select(
        *(
            name if name == "text" else col("original")[name].alias(name)
            for name in docs.columns
        )
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified. The model is trained on the documents' own labels."""
    return _restore_original_columns(
        identify_languages(_wrap_original_row(docs), train_language_model(docs)).filter(
            "lang_accepted"
        ),
        docs,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line."""
    return _update_char_count(
        _restore_original_columns(
            remove_duplicate_lines(_wrap_original_row(docs)), docs
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that could be used to infer them."""
    return _update_char_count(
        _restore_original_columns(sanitise(_wrap_original_row(docs)), docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_chunks(
        tokenize_and_chunk(docs, WORD_TOKENIZER, END_ID, SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
