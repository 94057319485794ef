"""The report sink: headerless CSV folders, replaced whole on every write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headerless CSV, rows in ``df``'s order.

    A ranked report is already small (a top-k), so it is written by a single
    task, which keeps rank order in one part file. Spark's CSV defaults apply:
    fields holding a comma, quote or line break are double-quoted with inner
    quotes escaped by a backslash, NULL is an empty field and an empty string
    is written as ``""``. Spark's overwrite mode replaces the folder, and its
    commit protocol only publishes files (and the ``_SUCCESS`` marker) once the
    job has finished, so an interrupted write never looks complete.
    """
    (df.coalesce(1).write.mode("overwrite")
       .option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report folder back with the report's column types, in file order.

    An unquoted empty field reads as NULL and a quoted ``""`` as the empty
    string. Spark's reader would turn both into NULL, because its NULL marker
    defaults to the empty string; a marker that cannot occur in a report
    (a lone NUL character) keeps them apart.
    """
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("multiLine", "true")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def report_is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))
