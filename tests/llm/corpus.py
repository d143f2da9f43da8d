"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing ly".split(),
    "de": "sch ei ch ung ge be ver tz pf keit zu ü ß ach".split(),
    "ru": "ст но то на ен ов ни ра во ко ль ся ы ж".split(),
}

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "value",
    "_spare",
    "slice",
    "count",
    "line",
    "first",
    "root",
    "group",
    "original",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, with extra columns whose names could collide."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def preserves_extra_columns(result: DataFrame) -> bool:
    return all(
        row[name] == "extra" for row in result.take(3) for name in CONFLICTING_COLUMNS
    )


EDGE_CASE_ROWS = [
    (901, None, "en"),
    (902, "", None),
    (903, " \t\r\n", "en"),
    (None, generate_text(904, 30), "en"),
    (905, generate_text(905, 30), "en"),
    (905, generate_text(905, 30), "en"),
    (905, generate_text(906, 30), None),
    (907, generate_text(907, 12_000), "en"),
]
