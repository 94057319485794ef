"""Keyed merges: review batches into a review table, listings into current rows,
and per-business review totals maintained batch after batch."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.session import checkpoint_root
from venue_analytics.sources.exports import path_exists
from venue_analytics.sources.schemas import REVIEW

REVIEW_COLUMNS = [f.name for f in REVIEW.fields]
# Changed keys up to which every task gets them all.
FEW_KEYS = 1_000_000


def _changed_keys(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys, as ``_key``, whose rows aren't one current row and batch rows equal to it."""
    # Hashes pass over NULLs and the text form over where a value ends, so both are compared.
    plain = [F.to_json(c) if kind.startswith("map<") else F.col(c)
             for c, kind in rows.select(*columns).dtypes]
    marks = rows.select(F.col(key).alias("_key"), F.col("_order.batch").alias("_batch"),
                        F.xxhash64(*plain).alias("_a"),
                        F.xxhash64(F.struct(*columns).cast("string")).alias("_b"))
    return (marks.groupBy("_key")
            .agg(F.count_if(F.col("_batch") == 0).alias("_current"),
                 *[F.min(c).alias(f"{c}0") for c in ("_a", "_b")],
                 *[F.max(c).alias(f"{c}1") for c in ("_a", "_b")])
            .where("_current != 1 OR _a0 != _a1 OR _b0 != _b1").select("_key"))


def upsert_by_key(current: DataFrame | None, batches: DataFrame, key: str, order: str) -> DataFrame:
    """Apply ``batches`` to ``current`` as upserts keyed by ``key``, in ``order``.

    A row of a later batch replaces the current row with the same key, and
    keys seen for the first time are inserted. All batches are applied in one
    aggregation: the surviving row of a key is the one with the greatest
    ``order``, compared in its own type (the current table comes before all
    batches), which is what applying them one after another gives. Re-applying a batch whose rows
    equal the current ones changes nothing: only rows of changed keys are moved, unless
    these are very many.
    """
    columns = [c for c in batches.columns if c != order]
    incoming = batches.select(
        *columns, F.struct(F.lit(1).alias("batch"), F.col(order).alias("at")).alias("_order"))
    if current is not None:
        before = F.struct(F.lit(0).alias("batch"),
                          F.lit(None).cast(batches.schema[order].dataType).alias("at"))
        current = current.select(*columns, before.alias("_order"))
        incoming = current.unionByName(incoming)
        checkpoint_root(batches.sparkSession)
        changed = _changed_keys(incoming, key, columns).checkpoint()
        if changed.count() <= FEW_KEYS:
            is_changed = F.col(key).eqNullSafe(F.col("_key"))
            kept = current.join(F.broadcast(changed), is_changed, "left_anti").select(*columns)
            moved = incoming.join(F.broadcast(changed), is_changed, "left_semi")
            return kept.unionByName(_latest_rows(moved, key, columns))
    return _latest_rows(incoming, key, columns)


def _latest_rows(incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    latest = (incoming.groupBy(key)
              .agg(F.max_by(F.struct(*columns), F.col("_order")).alias("_row")))
    return latest.select("_row.*")


def current_listings(exports: DataFrame, export_order: str, position: str) -> DataFrame:
    """One current row per non-NULL ``business_id`` from repeated listing exports.

    The row of the latest export wins; within one export, the row with the
    greatest ``review_count``, then the later position, wins. A listing
    repeats only a few times, so the window per id stays small.
    """
    ranked = Window.partitionBy("business_id").orderBy(
        F.col(export_order).desc(), F.col("review_count").desc_nulls_last(), F.col(position).desc())
    return (exports.where(F.col("business_id").isNotNull())
            .withColumn("_pick", F.row_number().over(ranked))
            .where(F.col("_pick") == 1).drop("_pick", export_order, position))


def _add_sums(a: Column, b: Column) -> Column:
    """Sum of two partial sums that are NULL while they have seen no value."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


_SUMS = ["sum_cool", "sum_stars", "sum_useful", "sum_funny"]


class IncrementalReviewTotals:
    """Per-business review totals kept in a state folder and extended batch by batch.

    The state is two Parquet tables, the (business_id, review_id) pairs seen so
    far and the per-business totals, written as a new version each time
    batches are applied; a small manifest row naming the version and the last
    applied batch is written after the data, and is what makes the version
    current. A stop before the manifest leaves the previous version current,
    so the next run redoes the interrupted batches and nothing is counted twice.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")

    def _manifest(self):
        """The newest manifest row (version folder and last applied batch), if any."""
        folder = f"{self.root}/manifest"
        if not path_exists(self.spark, folder):
            return None
        rows = (self.spark.read.schema("version string, last_batch string").json(folder)
                .orderBy(F.col("last_batch").desc()).limit(1).collect())
        return rows[0] if rows else None

    def last_applied(self) -> str | None:
        manifest = self._manifest()
        return manifest["last_batch"] if manifest else None

    def totals(self) -> DataFrame:
        manifest = self._manifest()
        if manifest is None:
            return self.spark.createDataFrame(
                [], "business_id string, total_users_reviewed bigint, "
                    "total_rate_value_received double")
        state = self.spark.read.parquet(f"{self.root}/{manifest['version']}/totals")
        rating = F.col(_SUMS[0])
        for name in _SUMS[1:]:
            rating = rating + F.col(name)
        return state.select("business_id", F.col("distinct_reviews").alias("total_users_reviewed"),
                            rating.cast("double").alias("total_rate_value_received"))

    def apply(self, reviews: DataFrame, batch_column: str, through: str | None = None) -> None:
        """Apply, in order, every batch after the last applied one (up to ``through``)."""
        manifest = self._manifest()
        pending = reviews
        if manifest is not None:
            pending = pending.where(F.col(batch_column) > F.lit(manifest["last_batch"]))
        if through is not None:
            pending = pending.where(F.col(batch_column) <= F.lit(through))
        last = pending.agg(F.max(batch_column)).first()[0]
        if last is None:
            return
        version = f"v-{uuid.uuid4().hex[:12]}"
        pairs = pending.select("business_id", "review_id").distinct()
        if manifest is not None:
            seen = self.spark.read.parquet(f"{self.root}/{manifest['version']}/seen")
            new_pairs = pairs.join(seen, ["business_id", "review_id"], "left_anti")
            all_seen = seen.unionByName(new_pairs)
        else:
            new_pairs, all_seen = pairs, pairs
        counts = new_pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("_new"))
        sums = pending.groupBy("business_id").agg(
            F.sum("cool").alias("d_cool"), F.sum("stars").alias("d_stars"),
            F.sum("useful").alias("d_useful"), F.sum("funny").alias("d_funny"))
        delta = sums.join(counts, "business_id", "left")
        if manifest is not None:
            old = self.spark.read.parquet(f"{self.root}/{manifest['version']}/totals")
            merged = old.join(delta, "business_id", "full")
            totals = merged.select(
                "business_id",
                (F.coalesce("distinct_reviews", F.lit(0)) + F.coalesce("_new", F.lit(0)))
                .alias("distinct_reviews"),
                *[_add_sums(F.col(s), F.col("d_" + s[4:])).alias(s) for s in _SUMS])
        else:
            totals = delta.select("business_id",
                                  F.coalesce("_new", F.lit(0)).alias("distinct_reviews"),
                                  *[F.col("d_" + s[4:]).alias(s) for s in _SUMS])
        all_seen.write.mode("overwrite").parquet(f"{self.root}/{version}/seen")
        totals.write.mode("overwrite").parquet(f"{self.root}/{version}/totals")
        (self.spark.createDataFrame([(version, str(last))], "version string, last_batch string")
         .coalesce(1).write.mode("append").json(f"{self.root}/manifest"))
