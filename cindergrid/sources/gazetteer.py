"""Parse the tab-separated county gazetteer, and read and write the county list derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    replace,
    split,
    when,
)

from cindergrid.execution import run_concurrently
from cindergrid.functions.parsing import non_empty, strip
from cindergrid.schemas import COUNTY_SCHEMA, to_ddl
from cindergrid.sources.sinks import CSV_OPTIONS, table_writer

# Maps each county list column to its source column in the gazetteer.
GAZETTEER_COLUMNS = {
    "geoid": "GEOID",
    "name": "NAME",
    "state": "USPS",
    "lat": "INTPTLAT",
    "lon": "INTPTLONG",
}


def read_gazetteer_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one gazetteer file into the ``gazetteer_lines`` schema."""
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", r"\r?\n"))
    )
    return lines.select(
        (col("pos") + 1).cast("bigint").alias("line_no"), col("col").alias("line_text")
    )


def parse_gazetteer_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``line_no`` and the five county fields as strings.

    Columns are resolved by name, ignoring their order and any whitespace around the names.
    """
    header = lines.orderBy("line_no").first()
    required = list(GAZETTEER_COLUMNS.values())
    names = (
        [name.strip() for name in header.line_text.split("\t")] if header else required
    )
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"the gazetteer's header lacks {', '.join(missing)}")
    fields = split("line_text", "\t")
    is_data = (col("line_no") > (header.line_no if header else 0)) & (
        strip(col("line_text")) != ""
    )
    return lines.filter(is_data).select(
        "line_no",
        *(
            non_empty(get(fields, names.index(source))).alias(name)
            for name, source in GAZETTEER_COLUMNS.items()
        ),
    )


def write_county_list(counties: DataFrame, path: str) -> None:
    """Overwrite ``<path>/json`` and ``<path>/csv``. Reading the files in name order yields ``list_no`` order."""
    ordered = counties.orderBy("list_no").select(*COUNTY_SCHEMA)
    run_concurrently(
        counties.sparkSession,
        lambda: table_writer(ordered).json(f"{path}/json", ignoreNullFields=False),
        lambda: table_writer(ordered).csv(f"{path}/csv", **CSV_OPTIONS),
    )


def read_county_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a county list from JSON Lines or a JSON array. Sorting by ``file`` and ``place`` restores its order."""
    text = strip(col("value"))
    joined_lines = concat(lit("["), replace(text, lit("\n"), lit(",")), lit("]"))
    as_array = when(text.startswith("["), text).otherwise(joined_lines)
    counties = from_json(
        as_array, f"array<struct<{to_ddl(COUNTY_SCHEMA)}>>", {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(
            col("_metadata.file_name").alias("file"),
            posexplode(counties).alias("place", "county"),
        )
        .select("file", "place", "county.*")
    )
