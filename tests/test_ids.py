"""Dense ordered ids across partitions equal a brute-force sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadloom.operators.ids import with_sequential_ids


def test_ids_follow_the_order_and_are_dense(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("a"), ((F.col("id") * 7919) % 5000).alias("b")
    ).repartition(13)
    out = with_sequential_ids(df, ["a", "b"], "seq", 100).collect()
    ordered = sorted(out, key=lambda r: (r["a"], r["b"]))
    assert [r["seq"] for r in ordered] == list(range(101, 5101))


def test_empty_input(spark):
    df = spark.createDataFrame([], "a BIGINT")
    assert with_sequential_ids(df, ["a"], "seq", 0).count() == 0
