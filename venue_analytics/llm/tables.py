"""Helpers shared by the text operators: reading, cutting lineage, components of a graph."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.session import checkpoint_root, scratch_path

TEXT_ROWS_PER_BATCH = 1000
FILTER_BITS = 1 << 26


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def ready_for_texts(spark: SparkSession) -> None:
    """Set the session up for Python functions that take whole texts.

    Spark sizes the batches it hands to Python by rows, so its default of 10,000
    long texts could fill a worker's memory; a smaller value set by the user is
    kept. Workers on this machine also learn where the package is (a cluster gets it
    with ``--py-files``).
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > TEXT_ROWS_PER_BATCH:
        spark.conf.set(key, str(TEXT_ROWS_PER_BATCH))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder.

    Unlike a checkpoint, which keeps the size estimated for its plan, the table is planned
    with its real size. Rounds that join the last round's rows need that, since estimates
    of joins multiply.
    """
    path = scratch_path(df.sparkSession, "text-rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among ``ids`` (distinct); few others are shuffled for it.

    The ids' hashes are set in a bitmap of ``FILTER_BITS`` bits, 8 MB whatever their number,
    that every task gets. Rows without their bit are dropped where they are; the join with the
    ids then decides on the rest. It is an inner join, since Spark would move a semi-join to
    the front.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    maps = (ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    likely = (rows.withColumn("_bucket", F.bitmap_bucket_number(place))
              .join(F.broadcast(maps), "_bucket")
              .where(F.getbit(byte.cast("bigint"), (bit % 8).cast("int")) == 1))
    return likely.select(rows.columns).join(ids, "doc_id")


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: the least id reachable from each end of the edges ``(a, b)``.

    Every round a node takes the least label among its neighbours and then its
    label's own label, so stars settle in two rounds and chains in
    logarithmically many. It runs until nothing changes.
    """
    arcs = written(edges.select(F.col("a").alias("id"), F.col("b").alias("other"))
                   .unionByName(edges.select(F.col("b").alias("id"), F.col("a").alias("other")))
                   .distinct())
    labels = written(arcs.groupBy("id").agg(F.min("other").alias("m"))
                     .select("id", F.least("id", "m").alias("component")))
    while True:
        near = (arcs.join(labels.select(F.col("id").alias("other"), "component"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        step = (labels.join(near, "id")
                .select("id", F.least("component", "near").alias("component"),
                        F.col("component").alias("before")))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        labels = written(step.join(above, "component", "left")
                         .select("id", F.least("component", F.coalesce("above", "component"))
                                 .alias("component"), "before"))
        moved = labels.where(F.col("component") != F.col("before")).limit(1).count()
        labels = labels.drop("before")
        if not moved:
            return labels
