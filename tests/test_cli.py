"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from cindergrid.cli import main
from cindergrid.jobs import IMPORT_JOBS, JOBS
from tests.support import (
    GAZETTEER_HEADER,
    make_date,
    make_fire_fetch,
    make_gazetteer_lines,
    make_timestamp,
    run,
    read_parquet_rows,
    read_text_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in (*IMPORT_JOBS, *JOBS)} <= set(
        capsys.readouterr().out.split()
    )


def test_builds_county_list_from_gazetteer_file(tmp_path, out):
    (tmp_path / "counties.txt").write_text(
        f"{GAZETTEER_HEADER}\r\nAA\t01001\tAlder\t32.53492\t-86.64274  \r\n"
    )
    main(["import_gazetteer", "--data", str(tmp_path / "counties.txt"), "--out", out])
    main(["county_list_build", "--data", out, "--out", out])
    expected = {
        "geoid": "01001",
        "name": "Alder",
        "state": "AA",
        "lat": 32.5349,
        "lon": -86.6427,
    }
    assert json.loads(read_text_files(f"{out}/county_list/json")) == expected


def test_report_is_written_under_job_name_or_printed(odd_dir, out, capsys):
    main(["fire_ingest_outcomes", "--data", odd_dir, "--out", out])
    assert len(read_parquet_rows(f"{out}/fire_ingest_outcomes", "run_id")) == 9
    main(["fire_ingest_outcomes", "--data", odd_dir])
    assert "failed_sources" in capsys.readouterr().out


def test_daily_job_defaults_to_single_day(odd_dir, out):
    main(["fire_ingest", "--data", odd_dir, "--out", out])
    assert not list(Path(out).glob("fire_files/run_date=*"))
    main(["fire_ingest", "--data", odd_dir, "--out", out, "--day", "all"])
    assert len(list(Path(out).glob("fire_files/run_date=*"))) == 4


def test_invalid_day_format_is_usage_error(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["fire_enrich", "--data", odd_dir, "--day", "06/01/2025"])
    assert "yyyy-MM-dd" in capsys.readouterr().err


def test_latest_ingest_run_of_day_determines_exit_code(tables, out, caplog):
    options = ["--data", tables.dir, "--out", out, "--day", str(make_date(1))]
    tables.add("ingest_runs", [run(1, "fire", make_timestamp(2))])
    tables.add(
        "fire_fetches",
        [
            make_fire_fetch(1, 1, "A", body="kept"),
            make_fire_fetch(2, 1, "B", http_status=503),
        ],
    )
    main(["fire_ingest", *options])
    assert "status 207, failed: ['B']" in caplog.text

    tables.add(
        "ingest_runs",
        [run(2, "fire", make_timestamp(2, 7)), run(3, "weather", make_timestamp(2))],
    )
    tables.add("fire_fetches", [make_fire_fetch(3, 2, "A", store_ok=False)]).add(
        "gazetteer_lines", make_gazetteer_lines("AA\t1\tAlder\t1\t1")
    )
    for job in ("fire_ingest", "weather_ingest"):
        with pytest.raises(SystemExit, match="failed"):
            main([job, *options])
    assert "status 500, failed: ['counties 1–1']" in caplog.text
    assert read_text_files(f"{out}/fire_files") == "kept"
