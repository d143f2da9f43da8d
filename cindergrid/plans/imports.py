"""Import published geography files as input tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.sources.gazetteer import read_gazetteer_file
from cindergrid.sources.geojson import read_county_shapes
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.sinks import publish_table
from cindergrid.sources.tables import table_path


def import_gazetteer(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Load a tab-separated county gazetteer file into the ``gazetteer_lines`` table."""
    return publish_table(
        read_gazetteer_file(spark, path),
        table_path(output_folder(spark, out_dir), "gazetteer_lines"),
    )


def import_borders(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Load GeoJSON county borders into the ``county_shapes`` table.

    Paths ending in ``.geojson`` are read as one document per file. Other paths are read as one feature per line,
    which lets Spark split a large file across tasks.
    """
    shapes = read_county_shapes(spark, path, multi_line=path.endswith(".geojson"))
    return publish_table(
        shapes, table_path(output_folder(spark, out_dir), "county_shapes")
    )
