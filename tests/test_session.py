"""What one task reads from a table or a shuffle, or ranks, has a fixed size."""

from __future__ import annotations

from pyspark.sql import functions as F
from basketry.session import configure


def test_a_larger_shuffle_gives_more_tasks(spark):
    configure(spark)
    rows = spark.range(2_000_000).select("id", *[F.xxhash64("id", F.lit(i)).alias(f"v{i}") for i in range(4)])
    dealt = rows.repartition("id").groupBy(F.spark_partition_id()).agg(*[F.max(f"v{i}") for i in range(4)])
    assert len(dealt.collect()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_larger_table_is_read_by_more_tasks(spark, scratch_dir):
    configure(spark)
    path = str(scratch_dir / "numbers")
    spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("n")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
