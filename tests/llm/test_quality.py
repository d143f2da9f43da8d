import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean, median_high

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cindergrid.llm import kneser_ney, quality
from cindergrid.llm.kneser_ney import train_model, with_perplexity
from cindergrid.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)

NGRAM_ORDER = 4
HASH_SPLIT_EXPR = "xxhash64(text) < 0 AS half"

# Synthetic texts that are deliberately garbled or repetitive.
GARBLED_TEXT = " ".join(
    "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=5))
    for n in range(100)
)
REPETITIVE_TEXT = " ".join("ing" * n for n in range(2, 40))
GOOD = [
    (n, generate_text(n, 100, lang), lang) for n, lang in enumerate(["en", "ru"] * 40)
]
ROWS = [*GOOD, (100, GARBLED_TEXT, "en"), (101, REPETITIVE_TEXT, "en"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(make_documents(spark, ROWS), NGRAM_ORDER)


def byte_ngrams(text: str | None) -> list[bytes]:
    padded = b"\xfe" * (NGRAM_ORDER - 1) + (text or "").encode() + b"\xff"
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def build_reference_model(texts: list[str]):
    """Fit interpolated modified Kneser-Ney and return a function giving the probability of an n-gram's last byte."""
    counts, counts_by_context, discounts = (
        Counter(ngram for text in texts for ngram in byte_ngrams(text)),
        defaultdict(dict),
        {},
    )
    for order in range(NGRAM_ORDER, 0, -1):
        n, discounts[order] = Counter(counts.values()), [0, 0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                discounts[order] = [0, *estimates]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        ngram_count = context_counts.get(ngram, 0)
        backoff_mass = sum(discount[min(count, 3)] for count in context_counts.values())
        return (
            ngram_count
            - discount[min(ngram_count, 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts.values())

    return probability


@pytest.mark.parametrize(
    "limit", [2**27, 40_000, 0], ids=["arrays", "arrays_and_join", "join"]
)
def test_perplexity_matches_reference_model(spark, model, configure, limit):
    configure(BROADCAST_BYTES.key, limit)
    unseen_rows = [(1, "quite new wörds", "en"), (2, "word", "unknown")]
    result = with_perplexity(
        make_documents(spark, GOOD[:4] + EDGE_CASE_ROWS[:-1] + unseen_rows), model
    )
    texts_by_fold = defaultdict(list)
    for row in make_documents(spark, ROWS).selectExpr("*", HASH_SPLIT_EXPR).collect():
        texts_by_fold[row.lang, row.half].append(row.text)
    for row in result.selectExpr("*", HASH_SPLIT_EXPR).collect():
        probability = build_reference_model(texts_by_fold[row.lang, not row.half])
        log_probs = [math.log(probability(ngram)) for ngram in byte_ngrams(row.text)]
        assert row.perplexity == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs))
        )
        segments = (
            log_probs[len(log_probs) * n // 9 : len(log_probs) * (n + 1) // 9]
            for n in range(9)
        )
        assert row.typical_perplexity == pytest.approx(
            math.exp(-median_high(map(mean, filter(None, segments))))
        )
    assert preserves_extra_columns(result)


def test_utf8_validation_is_not_repeated_after_scoring(spark, model, capsys):
    with_perplexity(make_documents(spark, ROWS), model).explain()
    post_udf_plan, _ = capsys.readouterr().out.split("ArrowEvalPython")
    assert "makeValid" not in post_udf_plan


def test_null_and_invalid_utf8_texts_are_scored_after_repair(spark, model):
    # Synthetic input with deliberately invalid UTF-8.
    text_expr = "explode(array(NULL, '', string(X'61FF62'), 'a\ufffdb')) AS text"
    texts_by_fold = defaultdict(list)
    for row in (
        make_documents(spark, ROWS)
        .filter("lang = 'en'")
        .selectExpr("text", HASH_SPLIT_EXPR)
        .collect()
    ):
        texts_by_fold[row.half].append(row.text)
    scored_df = with_perplexity(
        spark.range(1).selectExpr("'en' AS lang", text_expr), model
    )
    for row in scored_df.selectExpr(
        "make_valid_utf8(text) AS repaired", "perplexity", HASH_SPLIT_EXPR
    ).collect():
        probabilities = map(
            build_reference_model(texts_by_fold[not row.half]),
            byte_ngrams(row.repaired),
        )
        assert row.perplexity == pytest.approx(
            math.exp(-mean(map(math.log, probabilities)))
        )


def test_ngram_counts_of_all_orders_are_read_without_reaggregation(spark, capsys):
    kneser_ney._count_ngrams(make_documents(spark, ROWS), NGRAM_ORDER).explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_mixed_language_batch_is_split_into_full_single_language_slices():
    texts = pa.array(["a" * (kneser_ney.TEXT_SLICE_BYTES // 2)] * 6 + [""])
    languages = pa.array([1, 2] * 3 + [3])
    slices = [
        (language, row_indices.tolist())
        for language, row_indices, *_ in kneser_ney._iter_ngrams(
            texts, languages, NGRAM_ORDER
        )
    ]
    assert slices == [(1, [0, 2]), (1, [4]), (2, [1, 3]), (2, [5]), (3, [6])]
    assert not list(kneser_ney._iter_ngrams(texts[:0], languages[:0], NGRAM_ORDER))


def test_model_keys_are_unique(model):
    assert model.entries.count() == model.entries.select("key").distinct().count()


def test_rejects_documents_above_and_below_perplexity_bounds(spark, model):
    rows = quality.evaluate_quality(make_documents(spark, ROWS), model).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(ROWS) and all(by_id[n].kept for n, *_ in GOOD)
    assert by_id[100].perplexity > by_id[100].highest_perplexity
    assert by_id[101].perplexity < by_id[101].lowest_perplexity
    assert [(by_id[n].base_failed, by_id[n].kept) for n in (100, 101, 901, 902)] == [
        (False, False)
    ] * 2 + [(True, False)] * 2
    assert by_id[0].highest_perplexity > by_id[1].highest_perplexity


def test_rejects_text_with_one_third_noise(spark, model):
    # Deliberately replace the last third of clean synthetic texts with noise that is not in the training data.
    texts = [generate_text(n, 100) for n in range(200, 205)]
    noise = "".join(
        random.Random(200).choices("abcdefghijklmnopqrstuvwxyz    ", k=1000)
    )
    corrupted_rows = [
        (200 + n, text[: -(len(text) // 3)] + noise[: len(text) // 3], "en")
        for n, text in enumerate(texts)
    ]
    rows = quality.evaluate_quality(
        make_documents(spark, GOOD + corrupted_rows), model
    ).collect()
    assert sorted(row.doc_id for row in rows if row.kept) == [n for n, *_ in GOOD]
    assert any(
        row.typical_perplexity <= row.highest_perplexity for row in rows if not row.kept
    )
    assert all(
        row.perplexity > row.highest_whole_perplexity for row in rows if not row.kept
    )


def plain_measures(text: str) -> dict:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for n in range(8)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return dict(zip(quality.METRIC_COLUMNS, counts))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aé#|\n\r\x0b\x1c\xa0 ", "a b c d ", "a\n"]), max_size=30
        ).map("".join),
        max_size=5,
    )
)
def test_text_metrics_match_reference_implementation(texts):
    texts = texts + [text * 3 for text in texts]
    assert quality._compute_text_metrics(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == list(map(plain_measures, texts))


def test_repeat_candidates_exclude_ngrams_unique_within_document():
    word_ids = np.array([*range(100), *range(8), *range(100)])
    assert quality._find_repeat_candidates(
        word_ids, np.repeat([0, 1], [108, 100])
    ).tolist() == [0, 100]


@pytest.mark.parametrize("all_collide", [False, True])
def test_hash_collisions_are_not_counted_as_repeats(monkeypatch, all_collide):
    if all_collide:
        monkeypatch.setattr(quality.pd.util, "hash_array", np.zeros_like)
    ngram = "a b c d e f g h "
    texts = [
        "",
        ngram,
        ngram,
        ngram + ngram[::-1],
        f"{ngram}x y z {ngram}",
        ngram * 3,
        "a b",
    ]
    assert quality._compute_text_metrics(pa.array(texts)).to_pylist() == list(
        map(plain_measures, texts)
    )
