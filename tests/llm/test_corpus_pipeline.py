"""The stages from documents to packed sequences, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

ENGLISH = ("the of and to in is that it for was river stone light paper garden window bridge market "
           "winter summer letter copper people water morning evening").split()
GERMAN = ("der die und das ist nicht mit auf ein eine wasser garten fenster winter sommer brief "
          "kupfer morgen abend strasse licht schule wagen zwischen").split()
RUSSIAN = "река камень свет бумага сад окно мост рынок зима лето письмо медь люди вода утро".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept long"


def prose(words, seed, n=90):
    draw = random.Random(seed)
    return ". ".join(" ".join(draw.choices(words, k=9)).capitalize() for _ in range(n // 9)) + "."


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: (prose(ENGLISH, i), "en") for i in range(120)}
    texts |= {200 + i: (prose(GERMAN, i), "de") for i in range(120)}
    texts |= {400: (None, None), 401: ("", "en"), 402: ("12 34 !!", None)}
    texts |= {500 + i: (prose(ENGLISH, 7), "en") for i in range(9)}  # copies of document 7
    draw = random.Random(0)
    texts[600] = "".join(draw.choices("bcdfghjklmnpqrstvwxz  ", k=600)), None
    texts[601] = prose(RUSSIAN, 1), None
    rows = [(i, text, lang, "s", len(text or ""), 0) for i, (text, lang) in texts.items()]
    rows += [rows[3], (3, "Another " + rows[3][1], "en", "t", 0, 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(400) if i < 120 or 200 <= i < 320]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_quality_stage_drops_noise_and_keeps_prose(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.keep_good_prose(spark, docs, root)
    assert kept.columns == docs.columns
    found = set(ids(kept))
    assert not found & {400, 401, 600}
    assert len(found & set(range(320))) >= 235


def test_language_stage_drops_unknown_languages_and_noise(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.keep_known_languages(spark, docs, root)
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {400, 401, 402, 600, 601}


def test_one_of_each_group_of_copies_stays_once(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.keep_one_of_each_group(spark, docs, root)
    found = ids(kept)
    assert len(set(found)) == len(found) and 7 in found
    assert not set(found) & set(range(500, 509))
    third = kept.where("doc_id = 3").collect()
    assert [r.text for r in third] == ["Another " + prose(ENGLISH, 3)]


def test_whole_pipeline_packs_what_is_left(spark, root):
    pieces = pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept & set(range(320))) >= 230
    assert not kept & {400, 401, 402, 600, 601, *range(500, 509)}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_stages_take_an_empty_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
