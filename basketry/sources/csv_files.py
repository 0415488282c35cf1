"""Headed CSV files per table: the nightly export format.

Each table is written to `<folder>/<table>.csv`, a folder of headed CSV
parts written in parallel (one part per task, never funnelled through one
task). Fields holding a comma, quote or line break are quoted with quotes
doubled; null is an empty field and an empty string is `""`; timestamps are
ISO-8601 with microseconds and a +00:00 offset; decimals keep their scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schema import CSV_FILES, SCHEMAS, Tables
from basketry.functions.parsing import CSV_READ_OPTIONS, missing_to_null
from basketry.sources.csv_records import read_csv_records
from basketry.sources.exports import typed_fields

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_table(df: DataFrame, folder: str, table: str) -> str:
    """Write one table as headed CSV in its declared column order; returns the path.

    The file must not exist yet; nothing already stored is replaced.
    """
    path = f"{folder.rstrip('/')}/{CSV_FILES[table]}"
    columns = [f.name for f in SCHEMAS[table].fields]
    df.select(*columns).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def write_csv_tables(tables: Tables, folder: str) -> dict[str, str]:
    return {name: write_csv_table(df, folder, name) for name, df in tables.items()}


def read_csv_table(spark: SparkSession, folder: str, table: str, quoted_empty_is_null: bool = False) -> DataFrame:
    """Read a headed CSV table back into typed rows, by the export loader's rules.

    Columns match by the names in the header, in any order; others are left
    out. Several tasks share a large file, also with line breaks in its fields;
    the missing-value tokens become null and each field is parsed to its type.
    A missing file, or one without a declared column, is an error naming the file.
    """
    path = f"{folder.rstrip('/')}/{CSV_FILES[table]}"
    fields = SCHEMAS[table].fields
    options = dict(CSV_READ_OPTIONS)
    if quoted_empty_is_null:
        options["emptyValue"] = options["nullValue"]
    try:
        header = spark.read.options(**options, header="true").csv(path).columns
    except AnalysisException as error:
        raise FileNotFoundError(f"table {table}: cannot read {path}") from error
    missing = [f.name for f in fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    names = [f"c{i}" for i in range(len(header))]
    values = F.from_csv("record", ", ".join(f"{name} string" for name in names), {**options, "mode": "FAILFAST"})
    records = read_csv_records(spark, path).select("leads", F.inline(F.array(values)))
    same_header = reduce(lambda a, b: a & b, (F.col(name) == F.lit(column) for name, column in zip(names, header, strict=True)))
    is_row = F.when(~F.col("leads"), True).when(same_header, False).otherwise(F.raise_error(F.lit(f"a file under {path} has another header")).cast("boolean"))
    raw = records.where(is_row).toDF("leads", *header)
    text = {f.name: missing_to_null(F.col(f.name)) for f in fields}
    if quoted_empty_is_null:
        text = {name: F.nullif(F.nullif(value, F.lit("")), F.lit(options["nullValue"])) for name, value in text.items()}
    split = raw.select(*[value.alias(f"__t_{name}") for name, value in text.items()])
    return typed_fields(split, table, []).drop("parse_errors")


def read_csv_tables(spark: SparkSession, folder: str, quoted_empty_is_null: bool = False) -> Tables:
    return Tables(**{name: read_csv_table(spark, folder, name, quoted_empty_is_null) for name in SCHEMAS})
