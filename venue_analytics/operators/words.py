"""Words that set a business's reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.operators.ranking import top_k_per_group
from venue_analytics.operators.reviews import distinct_reviews
from venue_analytics.session import scratch_path

# Reviews of one business above which they are counted in several tasks.
BUSY_REVIEWS = 20_000
# Words at most whose number of businesses every task gets.
COMMON_WORDS = 1 << 17


def word_counts(review: DataFrame, busy_reviews: int = BUSY_REVIEWS) -> DataFrame:
    """``(business_id, piece, word, reviews)``: a business's reviews with each word.

    Every review's words are shuffled once, as a list, to where its business's words are
    counted. Reviews of a busy business are dealt to several pieces by their id; ``piece`` is
    NULL for all others.
    """
    letters = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    busy = (review.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > busy_reviews)
            .select("business_id", F.ceil(F.col("_n") / busy_reviews).alias("_pieces")))
    dealt = (review.select("review_id", "business_id", letters.alias("words"))
             .join(F.broadcast(busy), "business_id", "left")
             .withColumn("piece", F.pmod(F.xxhash64("review_id"), F.col("_pieces")))
             .repartition("business_id", "piece"))
    # The copies of a review are in one place too.
    return (distinct_reviews(dealt, "business_id", "piece", "words")
            .select("business_id", "piece", F.explode("words").alias("word"))
            .groupBy("business_id", "piece", "word").agg(F.count(F.lit(1)).alias("reviews")))


def distinctive_words(review: DataFrame, k: int = 10, busy_reviews: int = BUSY_REVIEWS,
                      common_words: int = COMMON_WORDS) -> DataFrame:
    """Per business, the ``k`` words with the highest score.

    A word counts once per review. Its score is the number of the business's reviews with it,
    times the logarithm of how many businesses there are for each one that has it. Words of all
    businesses score 0 and are left out. The counts are stored; those of common words are scored
    where they are read, and only those of rarer ones are shuffled to meet their number of
    businesses.
    """
    spark = review.sparkSession
    path = scratch_path(spark, "word-counts")
    word_counts(review, busy_reviews).write.parquet(path)
    pieces = spark.read.parquet(path)
    counted = (pieces.where("piece IS NULL").drop("piece")
               .unionByName(pieces.where("piece IS NOT NULL").groupBy("business_id", "word")
                            .agg(F.sum("reviews").alias("reviews"))))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).checkpoint()
    # All holders together are at most the rows stored, so few words have more than this.
    common = F.col("holders") > pieces.count() / common_words
    total = review.agg(F.count_distinct("business_id")).scalar()
    near = counted.join(F.broadcast(spread.where(common)), "word", "left")
    rare = (near.where("holders IS NULL").drop("holders")
            .join(spread.where(~common), "word"))
    scored = (near.where("holders IS NOT NULL").unionByName(rare)
              .withColumn("score", F.round(F.col("reviews") * F.ln(total / F.col("holders")), 6))
              .where("score > 0").drop("holders"))
    return (top_k_per_group(scored, ["business_id"], [F.desc("score"), F.asc("word")], k)
            .select("business_id", "rank", "word", "reviews", "score"))
