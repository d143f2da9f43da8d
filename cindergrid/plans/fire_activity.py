"""Spatial, temporal and intensity metrics for fire activity.

A *fire* is a complete detection with an accepted confidence level, deduplicated across deliveries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    shiftleft,
    sqrt,
    struct,
    try_divide,
    unix_date,
    year,
)

from cindergrid.functions.dates import forecast_day, month_start, detection_timestamp
from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    FIRE_DEDUP_KEY,
    get_distinct_fires,
    parse_county_id,
    get_valid_detections,
    get_gridded_fires,
    with_grid_cells,
)
from cindergrid.operators.proximity import OBSERVATION_COLUMNS, with_nearby_satellites
from cindergrid.operators.shapes import (
    neighbor_pairs,
    neighbor_pairs_with_self,
    get_valid_features,
)
from cindergrid.operators.subtotals import compute_subtotals
from cindergrid.operators.wavefront import fill_from_neighbors
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_folder,
)
from cindergrid.sources.sinks import publish_table
from cindergrid.sources.tables import read_table

CELL_KEY = ["cell_x", "cell_y"]

# Grid resolution of each heat map zoom level, in cells per degree.
ZOOM_LEVELS = (1, 4, 16, 64)

# A cell is a static source if it is active on at least this share of all days with fires (two days minimum).
STATIC_CELLS_PER_DEGREE = 64
STATIC_SHARE = 0.25

# Maximum distance and time gap for observations from two satellites to confirm each other.
CONFIRM_KM = 1.0
CONFIRM_MINUTES = 60

# Minimum daily fire count for a county to qualify as having a large fire.
LARGE_FIRE_COUNT = 10

# Minimum z-score for a county to be a hot spot (one-tailed p = 0.025).
HOT_SPOT_Z = 1.96

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Burned cells are counted on this grid, using HyperLogLog sketches of 2^14 registers (8 KB, 0.8% standard error).
GROUND_CELLS_PER_DEGREE = 256
SKETCH_BITS = 14

# Cumulative percentages of a year's fires that mark the start, midpoint and end of the season.
SEASON_PERCENTILES = {"season_start": 10, "season_middle": 50, "season_end": 90}


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_detections")


def fire_heat_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly heat maps at four zoom levels, and write them to ``heat_tiles``.

    Fires are aggregated once on the finest grid, then rolled up to the coarser levels.
    """
    max_resolution = max(ZOOM_LEVELS)
    cells = (
        get_gridded_fires(_read_detections(spark, data_dir), max_resolution)
        .groupBy(month_start("date").alias("month_start"), *CELL_KEY)
        .agg(
            count("*").alias("n_fires"),
            F.sum("frp").alias("sum_frp"),
            F.max("bright_ti4").alias("max_bright"),
        )
    )
    tile_coords = (
        floor(col(name) * col("cells_per_degree") / max_resolution)
        .cast("int")
        .alias(name)
        for name in CELL_KEY
    )
    tiles = (
        cells.withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .groupBy("cells_per_degree", "month_start", *tile_coords)
        .agg(
            F.sum("n_fires").alias("n_fires"),
            F.sum("sum_frp").alias("sum_frp"),
            F.max("max_bright").alias("max_bright"),
        )
    )
    return publish_table(
        tiles,
        f"{output_folder(spark, out_dir)}/heat_tiles",
        ["cells_per_degree", "month_start"],
    )


def fire_static_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find static heat sources, such as flares and furnaces: cells active on too many days to be open fires.

    These sources contribute to their county's score day after day. ``geoid`` is the county with the most
    fires in the cell.
    """
    fires = get_gridded_fires(
        _read_detections(spark, data_dir), STATIC_CELLS_PER_DEGREE
    )
    cell_days = fires.groupBy(*CELL_KEY, *COUNTY_DAY_KEY).agg(
        count("*").alias("n_fires"), F.sum("frp").alias("sum_frp")
    )
    cell_days = materialize(cell_days, "cell-days")
    min_active_days = cell_days.agg(
        greatest(count_distinct("date") * STATIC_SHARE, lit(2))
    ).scalar()
    static_sources = (
        cell_days.groupBy(*CELL_KEY)
        .agg(
            count_distinct("date").alias("n_days"),
            F.sum("n_fires").alias("n_fires"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.sum("sum_frp") / F.sum("n_fires")).alias("avg_frp"),
        )
        .filter(col("n_days") >= min_active_days)
    )
    primary_counties = (
        cell_days.filter("geoid IS NOT NULL")
        .groupBy(*CELL_KEY, "geoid")
        .agg(F.sum("n_fires").alias("n_fires"))
        .groupBy(*CELL_KEY)
        .agg(max_by("geoid", struct("n_fires", -col("geoid"))).alias("geoid"))
    )
    return static_sources.join(primary_counties, CELL_KEY, "left")


def fire_satellite_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other satellites that match each observation within 1 km and an hour, with the nearest distance.

    All confidence levels are included so that low-confidence observations can be confirmed.
    """
    observations = (
        _read_detections(spark, data_dir)
        .withColumn("seen_at", detection_timestamp())
        .select(*OBSERVATION_COLUMNS)
        .dropna()
        .distinct()
    )
    return with_nearby_satellites(observations, CONFIRM_KM, CONFIRM_MINUTES)


def fire_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's fires by UTC day and by the Pacific day that the forecasts use.

    A nighttime overpass falls on the previous evening in Pacific time, so the risk table joins it to the
    next day's weather. A fire is dated by its earliest observation.
    """
    fires = (
        get_valid_detections(
            _read_detections(spark, data_dir), detection_timestamp().alias("seen_at")
        )
        .filter("geoid IS NOT NULL")
        .groupBy(*FIRE_DEDUP_KEY)
        .agg(coalesce(forecast_day(F.min("seen_at")), "date").alias("local_date"))
    )
    return (
        fires.selectExpr(
            "geoid", "stack(2, date, 1, 0, local_date, 0, 1) AS (date, n_utc, n_local)"
        )
        .groupBy(*COUNTY_DAY_KEY)
        .agg(F.sum("n_utc").alias("n_utc"), F.sum("n_local").alias("n_local"))
    )


def fire_neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fires in neighboring counties per county and day, alongside the county's own count."""
    county_days = get_distinct_fires(_read_detections(spark, data_dir)).groupBy(
        *COUNTY_DAY_KEY
    )
    county_days = materialize(
        county_days.agg(count("*").alias("own_fires"), F.sum("frp").alias("frp")),
        "burning-days",
    )
    # Adjacency is symmetric, so grouping by neighbor_geoid gives each county the totals of its neighbors.
    exposure = (
        county_days.join(
            neighbor_pairs(read_table(spark, data_dir, "county_shapes")), "geoid"
        )
        .groupBy(col("neighbor_geoid").alias("geoid"), "date")
        .agg(
            count("*").alias("n_burning_neighbors"),
            F.sum("own_fires").alias("neighbor_fires"),
            F.sum("frp").alias("neighbor_frp"),
        )
    )
    return exposure.join(county_days.drop("frp"), COUNTY_DAY_KEY, "left").fillna(
        {"own_fires": 0}
    )


def fire_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per month, the counties whose neighborhood has significantly more fires than expected by chance.

    ``gi_z`` is the Getis-Ord Gi* statistic for the fire counts of a county and its neighbors, relative to all
    counties that have a shape; it is null if all counties have the same count. Neighborhoods without fires
    are excluded.
    """
    adjacency = neighbor_pairs_with_self(read_table(spark, data_dir, "county_shapes"))
    adjacency, metrics = materialize_with_metrics(
        adjacency, "neighborhoods", n_counties=expr("count_if(geoid = neighbor_geoid)")
    )
    neighborhood_sizes = adjacency.groupBy("geoid").agg(count("*").alias("n_counties"))
    fires = get_distinct_fires(_read_detections(spark, data_dir))
    monthly_counts = (
        fires.groupBy(month_start("date").alias("month_start"), "geoid")
        .count()
        .join(neighborhood_sizes, "geoid", "left_semi")
    )

    # Counties without fires have no row, so compute the mean and variance from sums and the total county count.
    month_window = Window.partitionBy("month_start")
    total_counties = lit(float(metrics["n_counties"]))
    mean = F.sum("count").over(month_window) / total_counties
    variance = F.sum(col("count") ** 2).over(month_window) / total_counties - mean**2
    neighborhood_size = col("n_counties")
    std_error = sqrt(
        col("variance")
        * neighborhood_size
        * try_divide(total_counties - neighborhood_size, total_counties - 1)
    )
    gi_z = try_divide(col("n_fires") - neighborhood_size * col("mean"), std_error)
    return (
        monthly_counts.withColumns({"mean": mean, "variance": variance})
        .join(adjacency, "geoid")
        .groupBy(
            "month_start", col("neighbor_geoid").alias("geoid"), "mean", "variance"
        )
        .agg(F.sum("count").alias("n_fires"))
        .join(neighborhood_sizes, "geoid")
        .select("month_start", "geoid", "n_counties", "n_fires", gi_z.alias("gi_z"))
        .withColumn("is_hot_spot", (col("gi_z") >= HOT_SPOT_Z).eqNullSafe(True))
    )


def county_hops_to_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per county and day, the hop distance to the nearest county with at least ten fires.

    Ties are broken by the smallest county ID. Counties with no path to such a county get nulls.
    """
    shapes = read_table(spark, data_dir, "county_shapes")
    counties = get_valid_features(shapes).select(
        parse_county_id("geoid").alias("geoid")
    )
    large_fire_days = (
        get_distinct_fires(_read_detections(spark, data_dir))
        .groupBy(*COUNTY_DAY_KEY)
        .count()
        .filter(col("count") >= LARGE_FIRE_COUNT)
        .join(counties, "geoid", "left_semi")
        .withColumn("origin", col("geoid"))
    )
    # Self-loops do not affect distances, but keep counties without neighbors in the result.
    return fill_from_neighbors(
        large_fire_days, neighbor_pairs_with_self(shapes), ["origin"], "min"
    ).selectExpr(
        "date",
        "geoid",
        "origin_step AS hops",
        "CAST(origin AS bigint) AS burning_geoid",
    )


def approx_fire_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of fire radiative power per county and overall (null ``geoid``).

    Uses mergeable, bounded-size quantile sketches to avoid sorting each county's fires.
    """
    fires = (
        get_distinct_fires(_read_detections(spark, data_dir))
        .filter("geoid IS NOT NULL")
        .select("geoid", "frp")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "frp", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    estimates = (
        quantiles[i].alias(f"frp_p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return compute_subtotals(
        fires,
        {"county": ["geoid"], "all": []},
        count("frp").alias("n_fires"),
        *estimates,
    ).drop("grain")


def approx_burning_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct burned grid cells by county, by month, by both and in total.

    Writes one HyperLogLog sketch per county and month to ``burning_cell_sketches``, then merges them for
    each grain. Duplicates do not affect a sketch, so no deduplication shuffle is needed.
    """
    detections = with_grid_cells(
        get_valid_detections(_read_detections(spark, data_dir)), GROUND_CELLS_PER_DEGREE
    ).filter("geoid IS NOT NULL")
    cell_id = shiftleft(col("cell_x").cast("bigint"), 32) + col("cell_y")
    sketches = detections.groupBy(
        "geoid", month_start("date").alias("month_start")
    ).agg(hll_sketch_agg(cell_id, SKETCH_BITS).alias("sketch"))
    return compute_subtotals(
        publish_table(
            sketches, f"{output_folder(spark, out_dir)}/burning_cell_sketches"
        ),
        {
            "county_month": ["geoid", "month_start"],
            "county": ["geoid"],
            "month": ["month_start"],
            "all": [],
        },
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("n_cells"),
    )


def fire_season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when the fire season starts, peaks and ends for each county and calendar year.

    The start, midpoint and end are the first dates by which 10%, 50% and 90% of the year's fires have occurred.
    The peak is the rolling seven-day window with the most fires that year, taking the earliest on ties.
    """
    fires = get_distinct_fires(_read_detections(spark, data_dir)).filter(
        "geoid IS NOT NULL"
    )
    year_window = Window.partitionBy("geoid", "fire_year")
    ordered_window = year_window.orderBy(unix_date("date"))
    daily_counts = fires.groupBy(
        *COUNTY_DAY_KEY, year("date").alias("fire_year")
    ).count()
    daily_counts = daily_counts.withColumns(
        {
            "n_fires": F.sum("count").over(year_window),
            "so_far": F.sum("count").over(ordered_window),
            "in_week": F.sum("count").over(ordered_window.rangeBetween(-6, 0)),
        }
    )
    season_date_exprs = (
        f"min(if(100 * so_far >= {percentile} * n_fires, date, NULL)) AS {name}"
        for name, percentile in SEASON_PERCENTILES.items()
    )
    return daily_counts.groupBy("geoid", "fire_year", "n_fires").agg(
        *map(expr, season_date_exprs),
        expr("min_by(date, struct(-in_week, date)) AS peak_week_end"),
        F.max("in_week").alias("peak_week_fires"),
    )
