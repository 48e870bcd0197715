"""Dense, ordered surrogate ids without funnelling rows through one task.

Rows are range-partitioned and sorted on the ordering key; each row's position inside its
partition comes from ``monotonically_increasing_id`` (partition index in the high bits, row index
in the low 33 bits). The partitioned, sorted frame is checkpointed so that a recomputation after
an executor loss cannot move rows between partitions. Per-partition row counts (one row per
partition, a proven bound) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.session import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def next_id_base(table: DataFrame, id_col: str = "id") -> int:
    """The current maximum id of a table, 0 when it is empty."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def with_sequential_ids(df: DataFrame, order_by: list, id_col: str, start: int) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_by`` order (which must be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_seq"), _LOW_BITS).alias("_part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), F.shiftright(F.col("_seq"), _LOW_BITS) == F.col("_part"))
        .withColumn(
            id_col,
            F.lit(start).cast("bigint") + F.col("_offset") + (F.col("_seq").bitwiseAND(F.lit(_LOW_MASK))) + 1,
        )
        .drop("_seq", "_part", "_offset")
    )
