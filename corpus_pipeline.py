"""From raw documents to packed training sequences, in four stages.

Every stage takes ``(spark, docs, root)`` and works on all that the one before it kept.
The last returns the pieces of the remaining documents with their place in the sequences.
A decision about a ``doc_id`` holds for every row that has it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm import queries
from venue_analytics.llm.language_id import UNDETERMINED, identify, train
from venue_analytics.llm.near_dedup import near_duplicates
from venue_analytics.llm.packing import pack
from venue_analytics.llm.quality_model import judge
from venue_analytics.llm.tables import table
from venue_analytics.llm.token_pieces import token_pieces
from venue_analytics.session import scratch_path


def keep_good_prose(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that read unlike those labelled good."""
    verdicts = judge(docs, table(spark, root, "labels").where("quality = 1"))
    return docs.join(verdicts.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in which no language is recognised.

    Plain bytes take eight bits each. A text that takes as many under the model of its nearest
    language isn't in that language: it is in one that no document is labelled with, or noise.
    """
    found = ("_language", "_share", "_bits")
    known = identify(docs, train(docs, queries.LANGUAGE_EXAMPLES), names=found)
    return known.where((F.col("_language") != UNDETERMINED) & (F.col("_share") >= 0.5)
                       & (F.col("_bits") < 8)).drop(*found)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of every group of near-duplicates, and it once.

    Of rows that share an id, the one with the least text stays.
    """
    found = near_duplicates(docs)
    docs = docs.join(found.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = (docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                .select("doc_id"))
    whole = F.struct(*docs.columns)
    first = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(whole, F.struct("text", F.to_json(whole))).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents' tokens into as few training sequences as the search finds."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.SEQUENCE_TOKENIZER)
    return pack(token_pieces(docs, file, queries.SEQUENCE_TOKENS), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_prose),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` below ``root``.

    Each stage's result is written as Parquet below the session's checkpoint folder and
    read again, so a lost executor costs at most the current stage.
    """
    docs = table(spark, root, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
