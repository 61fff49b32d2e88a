"""Row numbers within groups of any size, and new ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpointed


def number_rows(
    df: DataFrame, group_cols: Sequence[str], chunk: Column, order: Sequence[Column], name: str = "position", descending: bool = False
) -> DataFrame:
    """Add what row_number() over (partition by group order by order) gives, without gathering a group in one task.

    `chunk` is a value of the row that never decreases along the order, or never increases if `descending`: a month
    for rows by date, the first letters for rows by name.  A row's number is the number of the group's rows in
    earlier chunks plus its number within its own chunk.  Both follow from values alone, so the result doesn't
    depend on how Spark partitions the rows.  The order must end with a unique column.

    The number of earlier rows joins its chunk as a first row of its own, and a running sum counts on from there.  So the
    rows are shuffled once; a join that keeps null keys would shuffle them again.
    """
    keys = [*group_cols, "_chunk"]
    chunked = df.withColumn("_chunk", chunk)
    direction = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    earlier = Window.partitionBy(*group_cols).orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    counts = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*keys, F.sum("_n").over(earlier).alias("_before")).filter("_before IS NOT NULL")  # a group's first chunk needs none
    so_far = Window.partitionBy(*keys).orderBy(F.col("_before").asc_nulls_last(), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = chunked.unionByName(starts, allowMissingColumns=True).withColumn(name, F.sum(F.coalesce("_before", F.lit(1))).over(so_far))
    return counted.filter("_before IS NULL").select(*df.columns, name)


def give_out_ids(df: DataFrame, after: int, name: str = "id") -> DataFrame:
    """Add ids that follow each other from after + 1 on, in no particular order.

    Each partition gets a range of its own, as long as it has rows, so ids are given out everywhere at once.
    """
    held = checkpointed(df).withColumn("_row", F.monotonically_increasing_id())  # its upper bits number the partitions
    held = held.withColumns({"_part": F.shiftright("_row", 33), "_row": F.col("_row").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = held.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return held.join(ranges, "_part").select(*df.columns, (F.lit(after + 1) + F.col("_before") + F.col("_row")).alias(name))
