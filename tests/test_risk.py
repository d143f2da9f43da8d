"""Risk scoring tests on datasets small enough to verify by hand."""

import pytest

from cindergrid.operators.fires import get_distinct_fires
from cindergrid.plans.risk import risk_refresh
from cindergrid.schemas import MEASURES
from cindergrid.sources.commits import CommittedTable
from cindergrid.sources.tables import read_table
from tests.support import make_date, make_detection, make_forecast, collect_sorted_rows


def read_published_risk(spark, output_dir: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        CommittedTable(spark, f"{output_dir}/risk").read(), *columns
    )


def weather(geoid: int, measure_value: float, **overrides) -> dict:
    return (
        make_forecast(geoid=geoid, **dict.fromkeys(MEASURES, measure_value)) | overrides
    )


@pytest.fixture
def history(tables):
    """Seed weather measures ranging from 0 to 10, two fires in county 2 and one in county 3."""
    tables.add(
        "county_weather",
        [weather(1, 0.0), weather(2, 10.0), weather(3, 5.0, rain_sum_in=0.0)],
    )
    return tables.add(
        "fire_detections",
        [
            make_detection(county_geoid="00002", frp=10.0, bright_ti4=380.0),
            make_detection(county_geoid="2", frp=30.0, bright_ti4=420.0),
            make_detection(county_geoid="00003", frp=5.0, bright_ti4=300.0),
        ],
    )


def scores(spark, tables) -> list[tuple]:
    return collect_sorted_rows(
        risk_refresh(spark, tables.dir), "geoid", "num_fires", "risk_index"
    )


# County 3: 0.1 + 0.1 + 0.05 for the weather, 0.05 + 0.0125 + 0.0375 for its fire, -0.05 for the minimum temperature.
EXPECTED_RISK_ROWS = [("00001", None, None), ("00002", 2, 0.4), ("00003", 1, 0.3)]


def test_scores_match_hand_calculated_values(spark, history):
    assert scores(spark, history) == EXPECTED_RISK_ROWS


def test_ignores_duplicates_and_fires_without_weather(spark, history):
    duplicate = make_detection(
        county_geoid="3",
        frp=5.0,
        bright_ti4=300.0,
        satellite="N20",
        acq_time=1,
        run_date=make_date(9),
    )
    unmatched = [
        make_detection(county_geoid=geoid, frp=999.0) for geoid in ("00004", None)
    ]
    history.add("fire_detections", [duplicate, *unmatched]).add(
        "county_weather", [weather(2, 10.0)]
    )
    assert scores(spark, history) == EXPECTED_RISK_ROWS


def test_keeps_distinct_forecasts_and_null_measure_yields_null_score(spark, history):
    history.add(
        "county_weather",
        [weather(2, 10.0, county="ALDER"), weather(3, 5.0, temp_min_f=None)],
    )
    assert scores(spark, history) == [
        *EXPECTED_RISK_ROWS[:2],
        ("00002", 2, 0.4),
        ("00003", 1, None),
        EXPECTED_RISK_ROWS[2],
    ]


def test_new_maximum_with_null_date_rescales_historical_scores(spark, history):
    history.add("county_weather", [weather(1234567, 5.0, temp_max_f=20.0, date=None)])
    assert scores(spark, history) == [
        EXPECTED_RISK_ROWS[0],
        ("00002", 2, 0.3),
        ("00003", 1, 0.25),
        ("12345", None, None),
    ]


def test_constant_feature_makes_all_scores_null(spark, tables):
    tables.add(
        "county_weather", [weather(1, 0.0), weather(1001, 10.0, rain_sum_in=0.0)]
    )
    assert scores(spark, tables.add("fire_detections", [make_detection()])) == [
        ("00001", None, None),
        ("01001", 1, None),
    ]


def test_keeps_only_complete_detections_with_accepted_confidence(spark, tables):
    confidence_rows = [
        make_detection(confidence=code)
        for code in ("H", "h", "M", "n", "N", "m", "L", "l", " n", "high", None)
    ]
    incomplete_rows = [
        make_detection(**{column: None}) for column in ("frp", "bright_ti4", "acq_date")
    ]
    fires_df = get_distinct_fires(
        read_table(
            spark,
            tables.add("fire_detections", confidence_rows + incomplete_rows).dir,
            "fire_detections",
        )
    )
    assert collect_sorted_rows(fires_df, "confidence") == [
        ("H",),
        ("M",),
        ("h",),
        ("n",),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_county_id_fails_refresh_and_preserves_published_table(
    spark, history, out, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    risk_refresh(
        spark,
        history.add(
            "fire_detections", [make_detection(county_geoid="x", confidence="l")]
        ).dir,
        out,
    )
    with pytest.raises(Exception, match="county id is not an integer: 1.5"):
        risk_refresh(
            spark,
            history.add("fire_detections", [make_detection(county_geoid="1.5")]).dir,
            out,
        )
    assert (
        read_published_risk(spark, out, "geoid", "num_fires", "risk_index")
        == EXPECTED_RISK_ROWS
    )


def test_refresh_overwrites_published_table(spark, history, out):
    risk_refresh(spark, history.dir, out)
    risk_refresh(spark, history.add("county_weather", [weather(4, 1.0)]).dir, out)
    assert read_published_risk(spark, out, "geoid") == [
        ("00001",),
        ("00002",),
        ("00003",),
        ("00004",),
    ]
