"""Session settings the reports rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Shuffles are cut into so many partitions at least, and small neighbours are joined up to about this size for each task.
SHUFFLE_PARTITIONS, TASK_INPUT = 1_000, "4m"
#: A task reads so much of a stored table, compressed, since it groups the rows it reads before they are shuffled.
SCAN_INPUT = "8m"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on: UTC calendar and adaptive execution.

    Month and day boundaries follow the session time zone, so it is set to UTC.
    What a task reads from a table or a shuffle has a fixed size, so that
    larger tables give more tasks, not tasks that need more memory.
    """
    partitions = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_INPUT)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_INPUT)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Jobs that must cut lineage write there, so lost executors cannot change
    a result that was already observed.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for a job's own output."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/basketry-{purpose}-{uuid.uuid4().hex}"


def stored_rows(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to a new folder under the shared checkpoint folder and read from there: computed once, however often they are used."""
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
