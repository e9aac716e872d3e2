"""Assign global row numbers in a given sort order without shuffling to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

# monotonically_increasing_id() stores the row offset in these low bits and the partition id above.
ROW_OFFSET_BITS = 33


def with_global_rank(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add or replace ``rank``, a 1-based global row number. Ties get consecutive ranks.

    Range partitions are sorted in parallel, and only their row counts are collected to the driver.
    The sorted partitions are checkpointed first, so a task retry cannot change the range bounds.
    """
    sorted_df = reliable_checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    rank = F.lit(list(offsets))[partition_id] + F.col("rank") % 2**ROW_OFFSET_BITS + 1
    return sorted_df.withColumn("rank", rank)
