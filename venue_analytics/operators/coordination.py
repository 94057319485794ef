"""Authors who keep rating the same businesses alike at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import parse_timestamp
from venue_analytics.operators import graph as g


def _seconds(time: Column) -> Column:
    """Seconds since 1970 as the clock shows them, whatever the session's time zone."""
    return (F.unix_date(time.cast("date")).cast("long") * 86400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))


def _ratings(activity: DataFrame) -> DataFrame:
    time = parse_timestamp(F.col("date"))
    return (activity.where((F.col("kind") == "review") & F.col("user_id").isNotNull()
                           & F.col("stars").isNotNull() & time.isNotNull())
            .select("user_id", "business_id", "stars", _seconds(time).alias("at")).distinct())


def _outside_busiest(ratings: DataFrame) -> DataFrame:
    """Each author's ratings but for those of the most reviewed business they rated.

    Two authors who meet at two businesses also meet at one that is neither's busiest, so these
    ratings find every link, while a business that everyone reviews forms no pairs.
    """
    rated = ratings.select("user_id", "business_id").distinct()
    crowds = rated.groupBy("business_id").agg(F.count(F.lit(1)).alias("authors"))
    busiest = (rated.join(crowds, "business_id").groupBy("user_id")
               .agg(F.max(F.struct("authors", "business_id")).alias("busiest")))
    return (ratings.join(busiest, "user_id")
            .where(F.col("business_id") != F.col("busiest.business_id")).drop("busiest"))


def linked_authors(activity: DataFrame, hours: int = 72, businesses: int = 2) -> DataFrame:
    """Pairs ``(src, dst)`` of authors who met at ``businesses`` (two or more) businesses.

    Two authors meet at a business if they gave it the same stars at most ``hours`` apart.
    """
    if businesses < 2:
        raise ValueError("authors are linked by two businesses at least")
    span = hours * 3600
    ratings = _ratings(activity)
    # Ratings near each other lie in the same stretch of time or in neighbouring ones.
    stretch = F.floor(F.col("at") / span)
    rare = _outside_busiest(ratings).withColumn("stretch", stretch)
    others = rare.select("business_id", "stars", F.col("user_id").alias("dst"), F.col("at").alias("then"),
                         F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])).alias("stretch"))
    near = F.abs(F.col("at") - F.col("then")) <= span
    pairs = (rare.withColumnRenamed("user_id", "src").join(others, ["business_id", "stars", "stretch"])
             .where((F.col("src") < F.col("dst")) & near).select("src", "dst").distinct())
    met = (pairs.join(ratings.withColumnRenamed("user_id", "src"), "src")
           .join(ratings.select(F.col("user_id").alias("dst"), "business_id", "stars",
                                F.col("at").alias("then")), ["dst", "business_id", "stars"])
           .where(near).select("src", "dst", "business_id").distinct())
    return (met.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("met"))
            .where(F.col("met") >= businesses).select("src", "dst"))


def coordinated_groups(activity: DataFrame, hours: int = 72, businesses: int = 2) -> DataFrame:
    """Per linked author, the group that links connect them with and their direct partners.

    ``group_id`` is the least author id of the group and ``members`` its size. Authors without
    a link are left out.
    """
    links = linked_authors(activity, hours, businesses).checkpoint()
    partners = (g.both_directions(links).groupBy(F.col("node").alias("id"))
                .agg(F.count(F.lit(1)).alias("partners")))
    groups = g.connected_components(partners.select("id"), links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "component").join(partners, "id").select(
        F.col("id").alias("user_id"), F.col("component").alias("group_id"), "members", "partners")
