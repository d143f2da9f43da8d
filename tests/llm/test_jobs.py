"""Test the corpus jobs and pipeline on sample data, edge-case rows and empty tables."""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cindergrid.llm import queries
from cindergrid.llm.__main__ import main
from cindergrid.llm.identifiers import find_identifiers
from cindergrid.llm.queries import JOBS
from cindergrid.llm.word_cache import read_tokenizer
from cindergrid.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)
from tests.support import read_parquet_rows

PER_DOCUMENT_JOBS = [
    job
    for job in JOBS
    if job not in (queries.packed_sequences, queries.embedding_neighbors)
]


def run_all(spark, data_dir: str, jobs) -> dict:
    """Return the collected rows for each job. Jobs run concurrently because a small job uses only one core."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job(spark, data_dir).collect(), jobs))
        )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    return run_all(spark, sample_dir, JOBS)


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_row_per_document(results, sample, job):
    assert sorted(row.doc_id for row in results[job]) == sorted(sample)


def test_token_checksums(results, sample):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    for doc_id, *actual in results[queries.token_round_trip]:
        text = sample[doc_id]["text"]
        ids = tokenizer.encode(text).ids
        assert actual == [len(ids), sha256(",".join(map(str, ids))), sha256(text)]


def test_pii_spans_match_detected_identifiers(results, sample):
    for row in results[queries.personal_data_spans]:
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in find_identifiers(sample[row.doc_id]["text"])
        )
        assert row.spans.startswith(spans) and (row.base_sha256, row.n_card) == (
            sha256(spans),
            spans.count("card"),
        )


def test_detects_all_license_notices_without_false_positives(results, sample):
    for row in results[queries.document_licenses]:
        text = sample[row.doc_id]["text"]
        assert ("MIT" in row.licenses, "Reserved" in row.licenses) == (
            "under the MIT License" in text,
            "rights reserved" in text,
        )


def test_language_id_accuracy_on_held_out_documents(results, sample):
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"]
        for row in results[queries.document_languages]
        if row.held_out
    ]
    assert 0.2 < len(is_correct) / len(sample) < 0.3 and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_perplexity_filter_keeps_high_quality_documents(results, sample_dir):
    quality_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in results[queries.document_quality]
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] < 0.03 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0.25 * confusion_matrix[0, True]
    )


def test_cli_rebalances_shard_map_from_previous_run(spark, sample_dir, out):
    for _ in range(2):
        main(["document_shards", "--data", sample_dir, "--out", out])
    assert set(read_parquet_rows(f"{out}/document_shards", "map_version")) == {(2,)}


def test_empty_tables_give_empty_results(spark, out):
    make_documents(spark, []).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(
        f"{out}/embeddings.parquet"
    )
    assert not any(run_all(spark, out, (corpus_pipeline.run, *JOBS)).values())


def test_each_pipeline_stage_applies_its_transformation(spark):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    # The email address is synthetic test data.
    dirty_rows = [
        (40, f"{clean_rows[0][1]}.\n{generate_text(40, 80)}", "en"),
        (41, clean_rows[2][1].upper(), "en"),
        (42, f"{generate_text(42, 80)} kim@example.com", "en"),
    ]
    docs, texts_by_stage = (
        make_documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS).selectExpr(
            "*", "length(text) AS n_chars"
        ),
        {},
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        texts_by_stage[name] = {row.doc_id: row.text for row in docs.collect()}
        assert (
            docs.dtypes == expected_dtypes
            and preserves_extra_columns(docs)
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        assert all(texts_by_stage[name][n] == text for n, text, _ in clean_rows)
    assert texts_by_stage["language_id"].keys().isdisjoint({901, 902, 903})
    assert texts_by_stage["line_dedup"][40] == generate_text(40, 80)
    assert texts_by_stage["line_dedup"].keys() - texts_by_stage[
        "near_dedup"
    ].keys() == {41}
    assert texts_by_stage["personal_data"][42] == f"{generate_text(42, 80)} [EMAIL]"
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, "").collect()
    } == texts_by_stage["personal_data"].keys()
