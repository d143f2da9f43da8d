"""Build the county list and batch it for forecast requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    format_string,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from cindergrid.execution import broadcast_if_small
from cindergrid.functions.parsing import strip, to_double
from cindergrid.operators.ordered import with_preceding_count
from cindergrid.schemas import COUNTY_SCHEMA
from cindergrid.sources.gazetteer import parse_gazetteer_lines
from cindergrid.sources.scratch import materialize_with_count

# The states and territories outside the contiguous United States.
NON_CONTIGUOUS_STATES = ("AK", "HI", "PR", "GU", "VI", "MP", "AS")

# Counties per forecast request, and the decimal places kept in their coordinates.
BATCH_SIZE = 100
COORDINATE_DECIMALS = 4


def _assign_list_numbers(counties: DataFrame, *order_cols: str) -> DataFrame:
    ranked = with_preceding_count(counties, "n_before", [], order_cols)
    return ranked.select((col("n_before") + 1).alias("list_no"), *COUNTY_SCHEMA)


def get_tracked_counties(gazetteer_lines: DataFrame) -> DataFrame:
    """Return the contiguous US counties with their ``line_no``. Counties with a null state are kept."""
    is_non_contiguous = coalesce(col("state").isin(*NON_CONTIGUOUS_STATES), lit(False))
    coordinates = {
        name: F.round(to_double(strip(col(name))), COORDINATE_DECIMALS)
        for name in ("lat", "lon")
    }
    return (
        parse_gazetteer_lines(gazetteer_lines)
        .filter(~is_non_contiguous)
        .withColumns(coordinates)
    )


class CountyList:
    """The counties in request order, numbered from 1 as ``list_no``.

    Responses contain no county ids, so they can only be matched to counties by position.
    """

    def __init__(self, numbered_counties: DataFrame):
        self.rows, self.size = materialize_with_count(numbered_counties, "county-list")
        self.n_batches = -(-self.size // BATCH_SIZE)

    @classmethod
    def from_gazetteer(cls, gazetteer_lines: DataFrame) -> "CountyList":
        return cls(
            _assign_list_numbers(get_tracked_counties(gazetteer_lines), "line_no")
        )

    @classmethod
    def from_published(cls, county_json: DataFrame) -> "CountyList":
        return cls(_assign_list_numbers(county_json, "file", "place"))

    def require_any(self) -> "CountyList":
        if not self.size:
            raise ValueError(
                "the county list is empty; build it from the gazetteer first"
            )
        return self

    def batch_numbers(self) -> Column:
        """Return an array of all batch numbers."""
        return F.slice(sequence(lit(0), lit(self.n_batches)), 2, self.n_batches)

    def batch_size(self, batch_no: Column) -> Column:
        """Return the number of counties in a batch, or 0 if the batch does not exist."""
        remaining = self.size - (batch_no.cast("bigint") - 1) * BATCH_SIZE
        return when(
            batch_no.between(1, self.n_batches), least(remaining, lit(BATCH_SIZE))
        ).otherwise(0)

    def batch_label(self, batch_no: Column) -> Column:
        """Format a label with the list positions of a batch's first and last county."""
        offset = (batch_no.cast("bigint") - 1) * BATCH_SIZE
        return format_string(
            "counties %d–%d", offset + 1, offset + self.batch_size(batch_no)
        )

    def batches(self) -> DataFrame:
        """Return one row per batch, with its ``label`` and its county ids and coordinates in list order."""
        batch_no = ceil(col("list_no") / BATCH_SIZE).cast("int")
        batches = self.rows.groupBy(batch_no.alias("batch_no")).agg(
            self.batch_label(F.min(batch_no)).alias("label"),
            sort_array(collect_list(struct("list_no", "geoid", "lat", "lon"))).alias(
                "members"
            ),
        )
        array_exprs = [
            "members.geoid AS geoids",
            "members.lat AS latitudes",
            "members.lon AS longitudes",
        ]
        return broadcast_if_small(
            batches.selectExpr("batch_no", "label", *array_exprs), self.size
        )

    def pair(self, responses: DataFrame) -> DataFrame:
        """Explode parsed responses to one row per ``element`` and join each to its county by position.

        Unmatched elements and counties are dropped when a response and its batch differ in length.
        """
        elements = responses.select(
            "*",
            posexplode(F.slice("elements", 1, BATCH_SIZE)).alias("place", "element"),
        )
        return (
            elements.withColumn("element_no", col("place") + 1)
            .withColumn(
                "list_no",
                (col("batch_no").cast("bigint") - 1) * BATCH_SIZE + col("element_no"),
            )
            .drop("place", "elements", "body")
            .join(
                broadcast_if_small(
                    self.rows.withColumnRenamed("name", "county"), self.size
                ),
                "list_no",
            )
        )
