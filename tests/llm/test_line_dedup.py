import random
from itertools import combinations
from string import ascii_lowercase

import pytest

from cindergrid.llm import line_dedup
from cindergrid.llm.line_dedup import MinHashConfig, remove_duplicate_lines
from cindergrid.llm.union_find import union_find
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)
from tests.support import collect_sorted_rows


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_deduplicate(rows: list[tuple]) -> dict[tuple, str | None]:
    shingle_sets = {
        line: shingles(line)
        for _, text, *_ in rows
        for line in (text or "").split("\n")
        if line.strip()
    }
    component_by_line = {line: {line} for line in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared / (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared) >= 0.8:
            component_by_line.update(
                dict.fromkeys(
                    merged := component_by_line[a] | component_by_line[b], merged
                )
            )
    seen, deduplicated_texts = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        retained_lines = []
        for line in (text or "").split("\n"):
            if line not in seen:
                retained_lines.append(line)
                seen |= component_by_line.get(line, set())
        deduplicated_texts[doc_id, text] = text and "\n".join(retained_lines)
    return deduplicated_texts


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_deduplication_matches_brute_force(
    spark, request, without_python_workers, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    lines = [generate_text(n, 25, lang) for n in range(4) for lang in ("en", "ru")] + [
        "",
        " ",
        "Home",
        "😀 Home",
    ]
    for _ in range(90):
        words = rng.choice(lines).split(" ")
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        lines.append(" ".join(words))
    rows = (
        [(n, "\n".join(rng.choices(lines, k=5))) for n in range(50)]
        + EDGE_CASE_ROWS
        + [(None, lines[0] + "\nlast")]
    )
    result = remove_duplicate_lines(make_documents(spark, rows))
    expected = brute_force_deduplicate(rows)
    assert sorted(collect_sorted_rows(result, "doc_id", "text"), key=str) == sorted(
        ((row[0], expected[row[:2]]) for row in rows), key=str
    )
    assert preserves_extra_columns(result)


def test_lsh_has_high_recall_at_similarity_threshold(spark):
    originals = [generate_text(n, 40)[:187] for n in range(600)]
    pairs = [
        (line, line[:167] + generate_text(n, 20, "de")[:20])
        for n, line in enumerate(originals)
    ]
    assert all(
        0.79 < len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) < 0.83
        for a, b in pairs[:20]
    )
    lines = spark.createDataFrame(
        [(2 * n + side, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)]
    )
    line_buckets = set(
        collect_sorted_rows(
            line_dedup._explode_lsh_bands(
                lines.toDF("line_id", "line"), MinHashConfig()
            ),
            "line_id",
            "bucket",
        )
    )
    assert (
        len(
            {
                line_id
                for line_id, bucket in line_buckets
                if line_id % 2 and (line_id - 1, bucket) in line_buckets
            }
        )
        >= 590
    )


def make_near_duplicate_pairs(n_chars: int, n_pairs: int) -> list[tuple[str, str]]:
    """Generate lines of random letters, each paired with its shortest prefix that meets the Jaccard threshold."""
    rng = random.Random(n_chars)
    lines = ("".join(rng.choices(ascii_lowercase, k=n_chars)) for _ in range(n_pairs))
    return [(line, line[: n_chars - (n_chars - 7) // 5]) for line in lines]


@pytest.mark.parametrize("n_chars", [12, 16, 25, 35])
def test_lsh_has_high_recall_for_short_lines(spark, n_chars):
    pairs = make_near_duplicate_pairs(n_chars, 2000)
    assert all(
        0.8 <= len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) < 0.9
        for a, b in pairs
    )
    lines = spark.createDataFrame(
        [(2 * n + side, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)]
    )
    line_buckets = set(
        collect_sorted_rows(
            line_dedup._explode_lsh_bands(
                lines.toDF("line_id", "line"), MinHashConfig()
            ),
            "line_id",
            "bucket",
        )
    )
    assert (
        len(
            {
                line_id
                for line_id, bucket in line_buckets
                if line_id % 2 and (line_id - 1, bucket) in line_buckets
            }
        )
        >= 1990
    )


def test_hash_cutoff_does_not_change_minhash_signatures(spark, configure):
    configure("spark.sql.ansi.enabled", True)
    texts = [generate_text(n, 1 + n) for n in range(100)] + [
        "x",
        "-" * 500,
        "ha " * 300,
    ]
    lines = spark.createDataFrame(enumerate(texts), "line_id bigint, line string")
    expected_df = line_dedup._compute_lsh_buckets(lines, MinHashConfig()).selectExpr(
        "line_id", "posexplode(buckets)"
    )
    assert collect_sorted_rows(
        line_dedup._explode_lsh_bands(lines, MinHashConfig())
    ) == collect_sorted_rows(expected_df)
    assert (
        expected_df.count() == 12 * len(texts)
        and spark.conf.get("spark.sql.ansi.enabled") == "true"
    )


def test_removes_near_duplicates_of_repetitive_lines(spark):
    rows = [
        (1, "ha " * 300 + "\nfirst"),
        (2, "second\n" + "ha " * 200),
        (None, "ha " * 100 + "\n" + "ho " * 99),
    ]
    result = remove_duplicate_lines(make_documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, "ho " * 99),
        rows[0],
        (2, "second"),
    ]


def test_repetitive_line_signatures_are_computed_in_one_pass(spark):
    lines = spark.createDataFrame(
        enumerate(["ha " * 300, (generate_text(1, 8) + " ") * 40]),
        "line_id bigint, line string",
    )
    bands_df = line_dedup._explode_lsh_bands(lines, MinHashConfig())
    assert bands_df.count() == 24 and not any(
        "signed-again" in file for file in bands_df.inputFiles()
    )


def test_resolves_positions_only_for_duplicate_candidates(spark):
    # The separators make this line long but add few distinct shingles, so its signature needs a second pass.
    padded_line = "-" * 900 + generate_text(3, 12) + "=" * 900
    rows = [
        (1, f"Home\n{generate_text(1, 30)}\nHome"),
        (2, f"{padded_line}\n{generate_text(2, 30, 'ru')}"),
        (3, f"\n{padded_line}\nHome"),
    ]
    docs = make_documents(spark, rows)
    positions_df = line_dedup.find_line_components(docs).select(
        "place.document.doc_id", "place.line_no"
    )
    assert collect_sorted_rows(positions_df) == [(1, 0), (1, 2), (2, 0), (3, 1), (3, 2)]
    removed_lines = {
        row.doc_id: row.removed_lines for row in remove_duplicate_lines(docs).collect()
    }
    assert removed_lines == {1: [2], 2: [], 3: [1, 2]}


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_shared_buckets_are_exact_for_small_and_large_inputs(
    spark, request, configure, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    configure("spark.cindergrid.taskRows", 1000)
    bands_df = spark.range(5000).selectExpr(
        "id AS line_id", "explode(array(-1, id % 4990, id + 10000)) AS bucket"
    )
    assert collect_sorted_rows(line_dedup._find_shared_buckets(bands_df)) == [
        (bucket,) for bucket in range(-1, 10)
    ]


@pytest.mark.parametrize("step", [1, 77], ids=["ordered", "scattered"])
def test_union_find_resolves_long_path_and_star_graphs(spark, step):
    path_edges = spark.range(100).selectExpr(
        f"100 + id * {step} % 101 AS a", f"100 + (id + 1) * {step} % 101 AS b"
    )
    star_edges = spark.range(-9, 20).selectExpr("id", "20L")
    degenerate_edges = spark.sql("VALUES (50L, 50L), (51L, NULL)")
    expected = [(node, -9) for node in range(-8, 21)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert (
        collect_sorted_rows(
            union_find(
                path_edges.union(star_edges)
                .union(star_edges)
                .union(degenerate_edges)
                .coalesce(2)
            )
        )
        == expected
    )
