"""Reload an external SQL database from validated tables.

Spark commits JDBC writes per partition, and databases refuse to empty a table
that others refer to. So the rows first go into staging tables beside the real
ones. Then one transaction empties all six tables together and fills them from
the staging tables, parents first. Until it commits, readers see the old rows;
if anything fails they stay, and a rerun starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.schema import SCHEMAS, TABLE_ORDER, Tables

STAGING = "_staging"
Writer = Callable[[DataFrame, str, str, dict], None]
Executor = Callable[[SparkSession, str, dict, list[str]], None]


def _spark_jdbc(df: DataFrame, table: str, url: str, properties: dict) -> None:
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def _in_one_transaction(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run the statements over one connection and commit them together."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        connection.commit()
    finally:
        connection.close()  # without a commit, nothing has changed


def swap_statements() -> list[str]:
    """Empty the six tables in one statement, which their foreign keys allow, and fill them from the staging tables, parents first."""
    filled = []
    for name in TABLE_ORDER:
        columns = ", ".join(field.name for field in SCHEMAS[name].fields)
        filled.append(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {name}{STAGING}")
    return [f"TRUNCATE TABLE {', '.join(reversed(TABLE_ORDER))}", *filled, *(f"DROP TABLE {name}{STAGING}" for name in TABLE_ORDER)]


def write_jdbc(tables: Tables, url: str, properties: dict | None = None, batch_size: int = 500,
               writer: Writer = _spark_jdbc, execute: Executor = _in_one_transaction) -> list[str]:
    """Replace the rows of the six database tables, which must exist, by those of `tables`; returns the statements of the swap."""
    if not url:
        raise ValueError("a JDBC URL is required")
    settings = dict(properties or {})
    for name in TABLE_ORDER:
        writer(getattr(tables, name), f"{name}{STAGING}", url, {**settings, "batchsize": str(batch_size)})
    statements = swap_statements()
    execute(tables.orders.sparkSession, url, settings, statements)
    return statements
