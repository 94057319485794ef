"""The text operators over the tables below a folder, with their production settings.

Every function takes ``(spark, root)`` and returns one row per input row or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.kd_shards import shard_documents
from venue_analytics.llm.language_id import held_out, identify, train
from venue_analytics.llm.lexical_search import search
from venue_analytics.llm.license_scan import scan_licenses
from venue_analytics.llm.near_dedup import near_duplicates
from venue_analytics.llm.packing import pack
from venue_analytics.llm.page_text import page_texts
from venue_analytics.llm.piece_transducer import encode_texts
from venue_analytics.llm.quality_model import judge
from venue_analytics.llm.quality_rules import apply_rules
from venue_analytics.llm.secret_scan import scan_secrets, secret_digest
from venue_analytics.llm.spelling_variants import spelling_variants, word_counts
from venue_analytics.llm.spot_signatures import fingerprints
from venue_analytics.llm.tables import table
from venue_analytics.llm.token_pieces import token_pieces

#: Texts of each language that the language models learn from, about.
LANGUAGE_EXAMPLES = 2000
#: Length of a training sequence, and the file of its tokenizer in the tokenizer folder.
SEQUENCE_TOKENS = 2048
SEQUENCE_TOKENIZER = "word_bpe_49k.json"
#: The SentencePiece model in the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"
#: One in so many words is misspelt on purpose, so that there are known variants to find.
MISSPELT = 31


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component and verdict of every document: three-word shingles, 0.85 or more alike."""
    return near_duplicates(table(spark, root, "documents"), words=3, threshold=0.85)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them never serve as examples."""
    docs = table(spark, root, "documents")
    models = train(docs.where(~held_out(F.col("doc_id"))), LANGUAGE_EXAMPLES)
    return (identify(docs.select("doc_id", "text"), models)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness."""
    return fingerprints(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict of every document; those labelled good are the trusted ones."""
    return judge(table(spark, root, "documents"), table(spark, root, "labels").where("quality = 1"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document and its place in the training sequences."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENIZER)
    pieces = token_pieces(table(spark, root, "documents"), file, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, ratios and the rules' verdict of every document."""
    return apply_rules(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard (0 to 15) of every document and its place there."""
    return shard_documents(table(spark, root, "documents"), 16)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in every document."""
    return scan_licenses(table(spark, root, "documents"))


def main_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(table(spark, root, "pages"))


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_texts(table(spark, root, "documents"), file)


def word_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Near words, usual form and root of every word with seven letters or more that recurs."""
    words = word_counts(table(spark, root, "documents"), shortest=7, slip=MISSPELT)
    return spelling_variants(words.where("n >= 2"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of likely secrets in every document; its source owns a document."""
    docs = table(spark, root, "documents")
    return secret_digest(scan_secrets(docs, repository=F.col("doc_id"), owner=F.col("source")))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents most like each benchmark item, of all documents."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=20)
