"""Publishing an export: typed clean rows, rejected rows apart, repeats removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from venue_analytics.functions.lists import is_timestamp_text, parse_timestamp
from venue_analytics.operators.quality import comparable

#: The ids that a row of each export must carry, and its column that must be a time.
REQUIRED = {
    "business": (["business_id"], None),
    "reviewer": (["user_id"], "member_since"),
    "review": (["review_id", "business_id", "user_id"], "date"),
    "checkin": (["business_id"], None),
    "tip": (["business_id", "user_id"], "date"),
}


def publish(rows: DataFrame, export: str, folder: str) -> DataFrame:
    """Write the clean and the rejected rows of an export; return their numbers in one row.

    ``<folder>/clean/<export>`` gets every distinct acceptable row once, with its time typed
    and its maps in key order, and ``<folder>/rejected/<export>`` all others as they came.
    Tables of an earlier run are overwritten. The counts are those of the tables written.
    """
    ids, time = REQUIRED[export]
    good = F.lit(True)
    for name in ids:
        good &= F.col(name).isNotNull()
    if time:
        good &= is_timestamp_text(F.col(time))
    maps = [f.name for f in rows.schema if isinstance(f.dataType, MapType)]
    accepted = rows.where(good)
    clean = accepted.select(comparable(accepted)).distinct()
    for name in maps:
        clean = clean.withColumn(name, F.map_from_entries(name))
    if time:
        clean = clean.withColumn(time, parse_timestamp(F.col(time)))
    spark = rows.sparkSession
    tables = {"written": clean, "rejected": rows.where(~good)}
    counts = {"read": rows.count()}
    for kind, table in tables.items():
        path = f"{folder}/{'clean' if kind == 'written' else kind}/{export}"
        table.write.mode("overwrite").parquet(path)
        counts[kind] = spark.read.schema(table.schema).parquet(path).count()
    repeated = counts["read"] - counts["rejected"] - counts["written"]
    return spark.createDataFrame(
        [(export, counts["read"], counts["rejected"], repeated, counts["written"])],
        "export string, rows_read bigint, rows_rejected bigint, rows_repeated bigint, "
        "rows_written bigint")
