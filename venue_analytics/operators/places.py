"""Nearest neighbours among listings, over grids of growing cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.lists import category_set
from venue_analytics.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, latitude_2: Column,
                    longitude_2: Column) -> Column:
    """Distance on the sphere between positions in degrees."""
    a, b = F.radians(latitude), F.radians(latitude_2)
    half = (F.pow(F.sin((b - a) / 2), F.lit(2.0)) + F.cos(a) * F.cos(b)
            * F.pow(F.sin(F.radians(longitude_2 - longitude) / 2), F.lit(2.0)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def nearest_competitors(listings: DataFrame, k: int = 5, reach_km: float = 0.5,
                        growth: int = 5) -> DataFrame:
    """The ``k`` nearest listings that share a category with each listing, however far away.

    ``listings`` holds ``business_id`` (unique), ``latitude``, ``longitude`` and ``categories``.
    Positions are points in space, dealt to cubes twice as wide as the reach, so all that lies
    within reach of a listing is in the eight cubes nearest to it. A listing with ``k``
    competitors within reach is done, since none further away can be nearer. The others search
    again with a longer reach, so a listing meets many others only if few are close to it. The
    last search has no cubes and serves those with fewer than ``k`` competitors near them.
    """
    checkpoint_root(listings.sparkSession)
    a, b = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    axes = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    places = (listings.select("business_id", F.col("latitude").cast("double").alias("latitude"),
                              F.col("longitude").cast("double").alias("longitude"),
                              category_set(F.col("categories")).alias("category"),
                              *[(EARTH_RADIUS_KM * v).alias(n) for n, v in axes.items()])
              .where("latitude IS NOT NULL AND longitude IS NOT NULL AND size(category) > 0")
              .checkpoint())
    searching, done = places, []
    while True:
        last = reach_km > EARTH_RADIUS_KM
        side = 2 * reach_km
        cubes = [] if last else [f"cube_{n}" for n in axes]
        there = places.select(F.col("business_id").alias("competitor_id"), F.explode("category")
                              .alias("category"), F.col("latitude").alias("latitude_2"),
                              F.col("longitude").alias("longitude_2"),
                              *[F.floor(F.col(n) / side).alias(f"cube_{n}") for n in axes])
        here = searching.withColumn("category", F.explode("category"))
        for name in cubes:
            first = F.floor(F.col(name[-1]) / side - 0.5)
            here = here.withColumn(name, F.explode(F.array(first, first + 1)))
        km = great_circle_km(*(F.col(c) for c in ("latitude", "longitude", "latitude_2", "longitude_2")))
        pairs = (here.join(there.select("competitor_id", "category", "latitude_2", "longitude_2",
                                        *cubes), ["category", *cubes])
                 .where("business_id != competitor_id").groupBy("business_id", "competitor_id")
                 .agg(F.first(km).alias("distance_km"), F.count(F.lit(1)).alias("shared_categories")))
        nearest = Window.partitionBy("business_id").orderBy("distance_km", "competitor_id")
        found = (pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
                 .select("business_id", "rank", "competitor_id", "distance_km", "shared_categories"))
        if last:
            return reduce(DataFrame.unionByName, done, found)
        found = found.checkpoint()
        # Rounding must not make a listing just out of reach count as the last one needed.
        complete = (found.where((F.col("rank") == k) & (F.col("distance_km") < reach_km * 0.999999))
                    .select("business_id"))
        done.append(found.join(complete, "business_id", "left_semi"))
        searching = searching.join(complete, "business_id", "left_anti").checkpoint()
        if searching.isEmpty():
            return reduce(DataFrame.unionByName, done)
        reach_km *= growth


def current_open_listings(deliveries: DataFrame) -> DataFrame:
    """The newest row of every listing that is open now."""
    columns = ["latitude", "longitude", "categories", "is_open"]
    return (deliveries.where("business_id IS NOT NULL").groupBy("business_id")
            .agg(F.max_by(F.struct(*columns), "version").alias("now"))
            .select("business_id", "now.*").where("is_open = 1"))
