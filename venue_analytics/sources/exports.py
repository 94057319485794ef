"""Readers for the exports.

Production exports are JSON Lines files; the same entities may also be kept as
Parquet tables. Both are read with the declared schema, so no inference pass
runs and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from venue_analytics.sources.schemas import SCHEMAS

_CORRUPT = "_corrupt_record"

#: Names under which some exports hold a column.
OTHER_NAMES = {"member_since": "yelping_since"}

# File name of each export in a JSON Lines drop, keyed by entity.
EXPORT_FILES = {
    "business": "yelp_academic_dataset_business.json",
    "reviewer": "yelp_academic_dataset_user.json",
    "review": "yelp_academic_dataset_review.json",
    "checkin": "yelp_academic_dataset_checkin.json",
    "tip": "yelp_academic_dataset_tip.json",
    "business_delivery": "business_delivery.json",
    "activity": "activity.json",
}


def read_export(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read one export with its declared schema.

    ``path`` may be a JSON Lines file or folder, or a Parquet file or folder
    (chosen by a ``.parquet`` suffix). For JSON, a line that is blank or not valid
    JSON, or whose value does not fit its column's type, becomes a row of NULLs in
    every column instead of failing the job or keeping half a row; extra
    fields are ignored and missing ones are NULL.
    """
    schema = SCHEMAS[entity]
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return parse_lines(spark.read.text(path), entity)


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """The rows of an export's JSON Lines, given as ``value``, in batch or as a stream."""
    schema = SCHEMAS[entity]
    extra = [StructField(other, StringType()) for other in OTHER_NAMES.values()
             if entity == "reviewer"]
    whole = StructType([*schema, *extra, StructField(_CORRUPT, StringType())])
    # Each line is parsed with the whole schema, so what a line gives does not depend on
    # which columns a query reads; the options keep Spark from narrowing the schema.
    parsed = F.from_json("value", whole, {"mode": "PERMISSIVE",
                                          "columnNameOfCorruptRecord": _CORRUPT})
    good = F.col(f"line.{_CORRUPT}").isNull()

    def field(name: str) -> Column:
        value = F.col(f"line.{name}")
        if entity == "reviewer" and name in OTHER_NAMES:
            value = F.coalesce(value, F.col(f"line.{OTHER_NAMES[name]}"))
        return F.when(good, value).alias(name)

    return lines.select(parsed.alias("line")).select(*map(field, schema.names))


def load_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read entity ``entity`` below ``root``.

    ``root`` holds either ``<entity>.parquet`` tables or the JSON Lines export
    files named in ``EXPORT_FILES``; Parquet is preferred when both exist.
    """
    root = root.rstrip("/")
    parquet_path = f"{root}/{entity}.parquet"
    if path_exists(spark, parquet_path):
        return read_export(spark, parquet_path, entity)
    return read_export(spark, f"{root}/{EXPORT_FILES[entity]}", entity)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
