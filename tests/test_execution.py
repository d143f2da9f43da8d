"""Tests for physical plans, skew handling, scratch tables and concurrent execution."""

import re
import threading
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from cindergrid.execution import broadcast_if_small, run_concurrently
from cindergrid.operators.fires import get_distinct_fires
from cindergrid.operators.joins import Lookup, apply_salted_cogroup, skewed_join
from cindergrid.operators.ordered import with_preceding_count
from cindergrid.plans.enrichment import enriched_rows, read_landed_rows
from cindergrid.plans.risk import load_risk_scoring
from cindergrid.settings import BROADCAST_BYTES
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_path,
    scratch_scope,
)
from cindergrid.sources.sinks import write_table
from cindergrid.sources.tables import read_table, stream_table
from cindergrid.streaming.batches import run_batches
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_fire_scan_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan):
    plan_text = plan(
        get_distinct_fires(read_table(spark, sample_dir, "fire_detections"))
    )
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan_text)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("In(confidence", "IsNotNull(frp)", "IsNotNull(acq_date)")
    )
    assert read_schema.count(":") == 7


def test_scoring_uses_one_shuffle_and_no_window(spark, sample_dir, plan):
    operators = parse_plan_operators(plan(load_risk_scoring(spark, sample_dir).table()))
    assert operators.count("Exchange") == 1
    assert not {"Window", "CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators
    )


def test_enrichment_uses_no_shuffle_or_python_udf(spark, odd_dir, plan):
    plan_text = plan(enriched_rows(odd_dir, read_landed_rows(spark, odd_dir)))
    assert "Exchange" not in parse_plan_operators(plan_text)
    assert not re.search("Python|Arrow|NestedLoop|lambda", plan_text)


def test_table_above_threshold_is_not_broadcast(spark, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.key, 5 * 32)
    for n_rows, expected_join in ((5, "BroadcastHashJoin"), (6, "SortMergeJoin")):
        assert expected_join in parse_plan_operators(
            plan(
                spark.range(9).join(
                    broadcast_if_small(spark.range(n_rows), n_rows), "id"
                )
            )
        )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(spark, configure, out):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    write_table(
        spark.range(0, 60_000, 1, 8).selectExpr("xxhash64(id) AS id", "id > 9 AS hot"),
        out,
        ["hot"],
    )
    assert (
        len(list_data_files(f"{out}/hot=false")) == 1
        and len(list_data_files(f"{out}/hot=true")) > 3
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_cogroup_splits_hot_key_and_replicates_lookup_rows(spark):
    def count_group_rows(group, lookup_group):
        return group.from_pydict(
            {"n_rows": [group.num_rows], "n_lookup": [lookup_group.num_rows]}
        )

    df = spark.range(400).selectExpr("0 AS key", "id")
    lookup_df = spark.range(3).selectExpr("0 AS key", "id")
    row_counts, lookup_counts = zip(
        *collect_sorted_rows(
            apply_salted_cogroup(
                df, lookup_df, "key", count_group_rows, "n_rows bigint, n_lookup bigint"
            )
        )
    )
    assert sum(row_counts) == 400 and max(row_counts) < 40 and set(lookup_counts) == {3}


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.usefixtures("as_if_large")
def test_join_distributes_duplicate_rows_across_tasks(spark, configure, hot_key):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(0, 1000, 1, 20).selectExpr(
        f"if(id < 10, id, {hot_key}) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup(lookup_df, 5, ["key"]).join(skewed_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(
                    joined_df.selectExpr("spark_partition_id()", "value")
                )
            ).values()
        )
        < 400
    )
    assert collect_sorted_rows(
        skewed_join(skewed_df, 1000, lookup_df, ["key"])
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key"))


@pytest.mark.usefixtures("as_if_large")
def test_range_partitioned_preceding_count_matches_sequential_count(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(200).selectExpr("id", "id % 2 AS key")
    counts_df = with_preceding_count(
        df, "before", ["key"], ["id"], counted=df.id % 3 == 0
    )
    assert collect_sorted_rows(counts_df, "id", "before") == [
        (n, sum(k % 3 == 0 for k in range(n % 2, n, 2))) for n in range(200)
    ]


def test_micro_batches_run_with_adaptive_execution_enabled(spark, odd_dir, out):
    aqe_settings = []

    def record_aqe_setting(batch_df, _batch_id) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_batches(stream_table(spark, odd_dir, "ingest_runs"), out, record_aqe_setting)
    assert aqe_settings == ["true"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3), "scoped"))
        assert df.count() == 3 and list(checkpoint_dir.glob("*/*/scoped-*"))
    assert not list(checkpoint_dir.glob("*/*/scoped-*"))


def test_materializing_small_table_writes_few_files_and_counts_all_rows(spark):
    df, n_rows = materialize_with_count(
        spark.range(0, 500, 1, 100).selectExpr("monotonically_increasing_id() AS id"),
        "few",
    )
    assert len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert n_rows == df.distinct().count() == 500


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")


def test_run_concurrently_finishes_other_steps_when_one_fails(spark):
    failed, finished = threading.Event(), []

    def fail() -> None:
        failed.set()
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, fail, lambda: finished.append(failed.wait(30)))
    assert finished == [True]
