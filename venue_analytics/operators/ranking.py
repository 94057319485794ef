"""Ranking: top-k cuts and dense positions over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.session import checkpoint_root


def _numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted over its partitions, each row with its partition and place there.

    The places are stored in a checkpoint: range bounds are sampled anew for every plan
    with other columns, so offsets counted in one plan would not fit rows placed by another.
    """
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_local", F.monotonically_increasing_id()
                        - F.shiftleft(F.col("_part").cast("long"), 33))
            .checkpoint())


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k``
    and only those reach the final merge, so no full sort runs.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", salt_column: str | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """Ranks 1..k within each group by ``order``, which must be a total order.

    With ``salt_column`` the ranking runs in two phases so a group holding a
    large share of all rows is never ranked in one task: each group is split
    into ``salt_buckets`` pieces by a hash of ``salt_column``, the best ``k`` of
    every piece are kept, and the final ranking sees at most
    ``k * salt_buckets`` rows per group. The best ``k`` of a group are always
    among the best ``k`` of its pieces, so the result is exact.
    """
    if salt_column is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_column)), F.lit(salt_buckets))
        df = (df.withColumn("_salt", salt)
              .withColumn("_piece_rank", F.row_number().over(
                  Window.partitionBy(*group, "_salt").orderBy(*order)))
              .where(F.col("_piece_rank") <= k).drop("_salt", "_piece_rank"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order`` over the whole table.

    A window with no partition would pull every row into one task. Instead
    the rows are range-partitioned and sorted in place, each row's position
    inside its partition comes from ``monotonically_increasing_id`` (whose low
    bits count rows within a partition), and each partition's starting offset
    is a running total over per-partition counts. The count table has one row
    per partition, so broadcasting it is bounded by the partition count, not
    the data. ``order`` must be a total order (end it with a key).
    """
    sorted_rows = _numbered(df, order)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rows")).alias("_offset"))
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    # The broadcast join keeps each range partition's rows where they are, so
    # sorting within partitions restores the global order without a shuffle.
    return (ranked.withColumn(rank_name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_part", "_local", "_offset")
            .sortWithinPartitions(F.col(rank_name)))


def rank_within_groups(df: DataFrame, group: str, order: str, rank_name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its ``group`` by ascending ``order``.

    Unlike a window per group, a very large group is spread over several
    range partitions: each partition numbers its rows, and every (partition,
    group) piece starts at the number of the group's rows in earlier
    partitions. ``(group, order)`` must be unique.
    """
    sorted_rows = _numbered(df, [F.col(group), F.col(order)])
    pieces = sorted_rows.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"),
                                                     F.min("_local").alias("_first"))
    # One row per (partition, group) piece: a group spans at most every partition.
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_part", group, "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (sorted_rows.join(offsets, ["_part", group])
            .withColumn(rank_name, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .drop("_part", "_local", "_first", "_offset"))
