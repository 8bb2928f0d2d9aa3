"""Positions are given exactly once, however many rows and partitions there are."""

from pyspark.sql import functions as F

from tillscore.operators.ranking import with_position


def test_every_position_once(spark):
    rows = spark.range(0, 40_000, 1, 16).withColumn("points", F.pmod(F.xxhash64("id"), F.lit(500)))
    out = with_position(rows, ["-points", "id"])
    seen = out.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(seen) == (40_000, 1, 40_000)


def test_new_rows_change_the_positions(spark, scratch):
    folder = f"{scratch}/points"
    spark.range(10).write.parquet(folder)
    first = with_position(spark.read.parquet(folder), ["-id"])
    assert first.agg(F.max("position")).first()[0] == 10
    spark.range(10, 30).write.mode("append").parquet(folder)
    again = with_position(spark.read.parquet(folder), ["-id"])
    assert again.filter("id = 29").first()["position"] == 1
    assert again.agg(F.max("position")).first()[0] == 30
