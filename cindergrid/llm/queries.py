"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang) and ``embeddings.parquet`` (vec_id, embedding).
Where an operator's output is large, its job reports checksums that can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from cindergrid.llm import bpe
from cindergrid.llm.identifiers import IDENTIFIER_TYPES
from cindergrid.llm.kneser_ney import train_model
from cindergrid.llm.language import identify_languages, train_language_model
from cindergrid.llm.licenses import scan_licenses
from cindergrid.llm.line_dedup import remove_duplicate_lines
from cindergrid.llm.neighbors import nearest_neighbors
from cindergrid.llm.packing import tokenize_and_chunk, pack_chunks
from cindergrid.llm.personal_data import sanitise
from cindergrid.llm.quality import THRESHOLD_COLUMNS, METRIC_COLUMNS, evaluate_quality
from cindergrid.llm.sharding import plan_shards, build_shard_manifest
from cindergrid.llm.simhash import cluster_near_duplicates
from cindergrid.llm.vector_index import build_index
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.tables import table_path

N_SHARDS = 8
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 2048, 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _sha256_of_list(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards of similar byte size; ``slot`` is its position in the shard.

    The slot-to-shard map is stored in ``shard_map`` under ``out_dir`` and rebalanced by later runs.
    ``grown_shard`` is null because the assignment after adding a ninth shard depends on that map, not on the id.
    """
    docs = read_documents(spark, data_dir)
    shard_map = plan_shards(
        docs, f"{output_folder(spark, out_dir)}/shard_map", N_SHARDS
    )
    return build_shard_manifest(docs, shard_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{shard_map.version} AS map_version",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning the token count and checksums of the ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256_of_list(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers by kind, and list all sanitised spans as ``kind:start:end``.

    ``base_sha256`` is the checksum of that list excluding the ``term`` spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        _sha256_of_list(format_spans(filter_spans(*IDENTIFIER_TYPES))).alias(
            "base_sha256"
        ),
        array_join(format_spans(col("pii_spans")), ",").alias("spans"),
        size(filter_spans("term")).cast("bigint").alias("n_term"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any line that is a near duplicate of an earlier line in the corpus."""
    deduplicated = remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected ``licenses`` as a comma-separated string, with the supporting findings."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        array_join(sort_array(array_distinct("license_findings.license")), ",").alias(
            "licenses"
        ),
        size("license_findings").cast("bigint").alias("n_findings"),
        "license_findings",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    return identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_margin AS score",
        "lang_accepted AS accepted",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality using the base rules and a language model trained on the full corpus."""
    docs = read_documents(spark, data_dir)
    score_cols = (
        "perplexity",
        "typical_perplexity",
        *THRESHOLD_COLUMNS["typical_perplexity"],
        *THRESHOLD_COLUMNS["perplexity"],
    )
    return evaluate_quality(docs, train_model(docs)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *score_cols
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str = WORD_TOKENIZER
) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_path, END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100, with the measured recall."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    neighbors = nearest_neighbors(
        build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )
    return neighbors.rows.withColumn("sampled_recall", lit(neighbors.recall))


JOBS = (
    document_shards,
    token_round_trip,
    personal_data_spans,
    deduplicated_lines,
    document_licenses,
    document_languages,
    document_quality,
    near_duplicate_documents,
    packed_sequences,
    embedding_neighbors,
)
