"""Tests for loading weather files directly from a drop folder."""

import os
from pathlib import Path

import pytest

from cindergrid.plans.weather_folder import weather_folder_load
from cindergrid.sources.commits import CommittedTable
from tests.support import (
    list_data_files,
    make_forecast,
    collect_sorted_rows,
    stop,
    read_parquet_rows,
    make_weather_csv,
)


@pytest.fixture
def load(spark, tmp_path, out):
    """Return a helper that writes one forecast to each named file and loads the folder."""

    def write_and_load(files: dict[str, dict]) -> list[tuple]:
        folder = tmp_path / "drop 100%"
        (folder / "day").mkdir(parents=True, exist_ok=True)
        for name, row in files.items():
            (folder / name).write_text(make_weather_csv([row]))
        return collect_sorted_rows(
            weather_folder_load(spark, str(folder), out), "object_path", "version_no"
        )

    return write_and_load


def test_file_filter_applies_to_full_relative_path(load):
    paths = [
        "day/.z.csv",
        "day/_u.csv",
        "top.csv",
        ".z.csv",
        "day/a.CSV",
        "day/a.csv.tmp",
    ]
    assert load(dict.fromkeys(paths, make_forecast())) == [
        (path, 1) for path in paths[:3]
    ]


def test_each_file_version_is_appended_once(load, out):
    assert load({"day/a.csv": make_forecast()}) == load({}) == [("day/a.csv", 1)]
    assert load({"day/a.csv": make_forecast(lat="north")}) == [("day/a.csv", 1)]
    assert load({"day/a.csv": make_forecast()}) == [("day/a.csv", 1), ("day/a.csv", 3)]
    assert load({"day/a.csv": make_forecast()})[-1] == ("day/a.csv", 4)
    assert read_parquet_rows(
        f"{out}/folder_weather_rejected", "object_path", "version_no"
    ) == [("day/a.csv", 2)]


def test_files_are_loaded_exactly_once_after_failed_commit(load, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(CommittedTable, "commit", stop)
        load({"day/a.csv": make_forecast()})
    assert load({"day/b.csv": make_forecast()}) == [("day/a.csv", 1), ("day/b.csv", 1)]


def test_load_materializes_one_scratch_table_and_records_versions_in_one_pass(
    spark, load, monkeypatch, capsys
):
    original_commit = CommittedTable.commit
    scratch_tables = []

    def explain_and_commit(table, df, **metadata) -> None:
        scratch_tables.extend(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scope-*/*")
        )
        df.explain()
        original_commit(table, df, **metadata)

    load({"a.csv": make_forecast(), "b.csv": make_forecast()})
    monkeypatch.setattr(CommittedTable, "commit", explain_and_commit)
    assert (
        load({"a.csv": make_forecast()})
        == load({})
        == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
    )
    assert len(scratch_tables) == 1 and capsys.readouterr().out.count("FileScan") == 2


def test_tracks_latest_file_version_even_if_empty_or_backdated(spark, tmp_path, out):
    csv_path = tmp_path / "drop" / "a.csv"
    csv_path.parent.mkdir()

    def load_folder() -> list[tuple]:
        return collect_sorted_rows(
            weather_folder_load(spark, str(csv_path.parent), out), "version_no", "state"
        )

    assert load_folder() == []
    duplicates_csv = make_weather_csv([make_forecast(state=None)] * 2)
    for text, mtime, expected_versions in (
        (duplicates_csv, 3000, [1, 1]),
        ("", 2000, [1, 1]),
        (duplicates_csv, 1000, [1, 1, 3, 3]),
    ):
        csv_path.write_text(text)
        os.utime(csv_path, (mtime, mtime))
        assert (
            load_folder()
            == load_folder()
            == [(version_no, None) for version_no in expected_versions]
        )


def test_files_are_distributed_across_tasks_after_shuffle_join(
    spark, load, configure, out
):
    n_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", n_cores)
    load({"first.csv": make_forecast()})
    load({f"day/{i}.csv": make_forecast() for i in range(20 * n_cores)})
    assert len(list_data_files(f"{out}/folder_weather/load_id=1")) > n_cores // 2
