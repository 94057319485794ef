"""Text operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venue_analytics.llm import near_dedup, quality_model, queries
from venue_analytics.llm.kd_shards import shard_documents
from venue_analytics.llm.language_id import held_out, identify, train
from venue_analytics.llm.license_scan import NOTICES, scan_licenses
from venue_analytics.llm.near_dedup import estimated_jaccard, near_duplicates, registers
from venue_analytics.llm.packing import evolve, pack
from venue_analytics.llm.page_text import induce, main_text, page_texts
from venue_analytics.llm.piece_transducer import PieceTransducer, encode_texts
from venue_analytics.llm.quality_model import judge, kneser_ney
from venue_analytics.llm.quality_rules import apply_rules
from venue_analytics.llm.shingles import jaccard, mix, shingle_hashes, word_hashes
from venue_analytics.llm.spot_signatures import fingerprints
from venue_analytics.llm.tables import rows_with_ids
from venue_analytics.llm.token_pieces import WordTokenizer, token_pieces

WORDS = "river stone light paper garden window bridge market winter summer letter copper".split()
LINKING = "the of and is was to in on with a".split()


def _prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS if i % 2 else LINKING) + (str(rng.randrange(99)) if i % 5 == 0
                                                             else "") for i in range(n))


#: Odd rows: NULL, empty, blank, one word, repeated rows, a NULL id, a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "the the the"), (6, "a b"), (6, "a b"),
       (None, "no id here"), (8, "x" * 70_000 + " end"), (9, "ÜBER naïve 日本語 😀 don't")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i else None, "s", i) for i, t in ODD]
    # The last column's name clashes with one that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept long")


@pytest.fixture(scope="module")
def empty_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_word_hashes_depend_on_the_word_alone():
    assert word_hashes("Stone a stone")[0] == word_hashes("the stone")[1]
    assert len(word_hashes("a" * 3_000_000 + " b c")) == 3
    assert len(word_hashes(None)) == len(word_hashes(" \n")) == 0


def test_sketches_estimate_similarity():
    values = mix(np.arange(10**6, 10**6 + 3000, dtype=np.uint64))
    a, b = values[:2000], values[500:2500]
    assert abs(estimated_jaccard(registers(a), registers(b), 2000, 2000) - 0.6) < 0.15
    # Registers of a union are the larger ones of its parts.
    both = np.maximum(registers(a), registers(b))
    assert (both == registers(values[:2500])).all()


def _components(texts: dict[int, str], words: int, threshold: float) -> dict[int, int]:
    sets = {i: shingle_hashes(t, words) for i, t in texts.items()}
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a])
             and (lambda s, u: s >= threshold * u)(*jaccard(sets[a], sets[b]))]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = {i: _prose(i % 12) for i in range(150)}
    for i in range(12, 150):  # from exact copies to half-rewritten ones
        words = texts[i].split()
        for _ in range(rng.randrange(0, 9)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for words, threshold in ((3, 0.85), (5, 0.8)):
        found = {r["doc_id"]: r["component_id"]
                 for r in near_duplicates(docs, words, threshold).collect()}
        assert found == _components(texts, words, threshold)


def test_large_groups_with_few_unlinked_texts_are_dealt_once(spark):
    rows = spark.range(20_000).selectExpr("id", "1 AS p", "id % 10000 <> 0 AS linked")
    dealt = near_dedup._blocks(rows, "p", F.expr("NOT linked"))
    assert dealt.count() < 20_100
    # The two unlinked texts meet every text.
    mates = dealt.alias("a").where("NOT a.linked").join(dealt.alias("b"), ["x", "y"])
    assert [r[0] for r in mates.groupBy("a.id").agg(F.count_distinct("b.id").alias("n"))
            .select("n").collect()] == [20_000, 20_000]


def test_near_duplicates_found_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 7)
    rng = random.Random(8)
    texts = {}
    for i in range(120):  # chains of edits, so that ends of a group are unlinked
        words = (texts[i - 3] if i > 2 else _prose(i)).split()
        words[rng.randrange(len(words))] = f"edit{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 3, 0.85).collect()}
    assert found == _components(texts, 3, 0.85)


def test_near_duplicates_of_odd_rows(odd_docs, empty_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD)
    assert {(r["doc_id"], r["n_shingles"]) for r in rows} >= {(1, 0), (2, 0), (3, 0), (4, 1), (6, 1)}
    assert all(r["kept"] for r in rows)
    assert near_duplicates(empty_docs).count() == 0


def test_fingerprints(odd_docs, empty_docs, spark):
    texts = [_prose(1), _prose(2), _prose(1), "", _prose(3)]
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted(fingerprints(docs).collect())
    assert [r["doc_id"] for r in found] == [0, 10, 20, 30, 40]
    for i, row in enumerate(found):
        half, following = len(texts[i]) // 2, texts[(i + 1) % len(texts)]
        copy = texts[i][:len(texts[i]) - half] + following[:half]
        assert row["edited_sha256"] == hashlib.sha256(copy.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[2]["fingerprint"] != found[1]["fingerprint"]
    assert 0.15 < found[0]["near_edited"] < 0.6 and found[0]["near_next"] < 0.1
    assert fingerprints(odd_docs).count() == len(ODD)
    assert fingerprints(empty_docs).count() == 0


def test_pieces_equal_the_tokenizer(spark, tokenizer_dir, odd_docs):
    file = os.path.join(tokenizer_dir, queries.SEQUENCE_TOKENIZER)
    tokenizer = Tokenizer.from_file(file)
    own = WordTokenizer(open(file).read())
    for text in [t or "" for _, t in ODD if len(t or "") < 1000] + [_prose(5), "IT'S <|endoftext|> 12ab"]:
        assert own.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    rows = sorted(token_pieces(odd_docs.where("doc_id = 8"), file, 100).collect())
    assert [r["start"] for r in rows] == [100 * i for i in range(len(rows))]
    assert all(r["length"] == 100 for r in rows[:-1])
    ids = np.append(own.ids(dict(ODD)[8]), np.uint32(0)).astype("<u4")
    assert rows[0]["ids_crc32"] == zlib.crc32(ids[:100].tobytes())


def test_packing(spark, empty_docs, tokenizer_dir):
    rng = random.Random(2)
    sizes = [rng.randrange(1, 60) for _ in range(300)]
    groups = evolve(sizes, 100, 1)
    assert sorted(i for g in groups for i in g) == list(range(300))
    assert max(sum(sizes[i] for i in g) for g in groups) <= 100
    # Neither all sizes nor the pieces over half a sequence allow fewer.
    least = max(-(-sum(sizes) // 100), sum(s > 50 for s in sizes))
    assert len(groups) <= least + 2
    pieces = spark.createDataFrame([(i, 0, s) for i, s in enumerate(sizes)],
                                   "doc_id long, piece int, length long")
    rows = pack(pieces, 100).orderBy("sequence_id", "offset").collect()
    assert len(rows) == 300
    end: Counter = Counter()
    for r in rows:
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
    assert max(end.values()) <= 100
    file = os.path.join(tokenizer_dir, queries.SEQUENCE_TOKENIZER)
    assert pack(token_pieces(empty_docs, file, 100), 100).count() == 0


def test_languages_of_held_out_documents(spark, sf001, odd_docs, empty_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    models = train(docs.where(~held_out(F.col("doc_id"))), 300)
    judged = identify(docs.where(held_out(F.col("doc_id"))), models)
    assert judged.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(odd_docs, models).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0)
    assert identify(odd_docs, train(empty_docs, 300)).where("lang_pred != 'und'").count() == 0
    assert identify(empty_docs, models).count() == 0


def test_quality_model(spark, sf001, odd_docs, empty_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = kneser_ney(docs.limit(50))
    # What follows a context has a total probability of one, backing off included.
    first = model.where("seen AND length = 1").select(F.sum(F.pow(F.lit(2.0), -F.col("bits")))).first()[0]
    assert 0.9 < first <= 1.0001
    verdicts = judge(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    unseen = verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r["quality"]: r["share"] for r in unseen.groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.95 and share[0] < 0.15
    odd = judge(odd_docs, labels.limit(0))
    assert odd.count() == len(ODD) and odd.where("doc_id IN (1, 2) AND kept").count() == 0
    assert judge(empty_docs, labels).count() == 0


def test_bits_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    rows = [(i // 2, "en", _prose(i // 2)) for i in range(20)]  # every row twice
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = kneser_ney(docs.where("doc_id < 5"))
    whole = sorted(quality_model.bits_of_texts(docs, model).collect())
    monkeypatch.setattr(quality_model, "SHARD_ROWS", model.count() // 3)
    parts = sorted(quality_model.bits_of_texts(docs, model).collect())
    assert len(whole) == len(parts) == len(rows)
    for a, b in zip(whole, parts):
        assert a[:3] == b[:3] and a["bits"] == pytest.approx(b["bits"], rel=1e-5)


def test_each_language_has_its_own_quality_limit(spark):
    """Trusted texts of one language are even, those of the other hold more or less noise."""
    def noisy(i: int, share: float) -> str:
        rng = random.Random(i)
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
                        if rng.random() < share else w for w in _prose(i, 120).split())

    rows = [(i, "even", _prose(i, 120)) for i in range(100)]
    rows += [(100 + i, "mixed", noisy(i, i / 100)) for i in range(100)]
    rows += [(200, "even", noisy(200, 0.3)), (201, "mixed", noisy(200, 0.3))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = {r["doc_id"]: r["kept"] for r in judge(docs, docs.where("doc_id < 200")).collect()}
    assert not kept[200] and kept[201] and all(kept[i] for i in range(100))


def _measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    covered = {j for i, r in enumerate(runs) if seen[r] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_rules(spark, odd_docs, empty_docs):
    texts = [t for _, t in ODD] + [_prose(1) + "\n" + _prose(1) + "\n\n" + _prose(2), "a b c " * 40,
                                   "x|y <b> & *\nsame\nsame\n same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in apply_rules(docs).collect():
        assert tuple(r[1:6]) == _measures(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    assert "Python" not in apply_rules(docs)._jdf.queryExecution().toString()
    assert apply_rules(odd_docs).count() == len(ODD) and apply_rules(empty_docs).count() == 0


def test_shards(spark, odd_docs, empty_docs):
    rows = [(i, _prose(i % 700, 20 + i % 90), f"l{i % 3}", f"s{i % 7}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = shard_documents(docs).collect()
    text = {i: t for i, t, *_ in rows}
    sizes, slots, where = Counter(), {}, {}
    for r in found:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 1
        assert r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode())
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert where.setdefault(text[r["doc_id"]], r["shard"]) == r["shard"]
    assert len(sizes) == 16 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(odd_docs).count() == len(ODD)
    assert shard_documents(empty_docs).count() == 0


def test_licenses(spark, odd_docs, empty_docs):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [_prose(1) + "\n" + notice, "Released under the MIT License. " + _prose(2), _prose(3),
             _prose(4) + " licensed under cc by-nc 4.0 " + _prose(5) + " " + notice]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in scan_licenses(docs).collect()} == {
        0: ["GPL-3.0"], 1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0", "GPL-3.0"]}
    assert scan_licenses(odd_docs).where("size(licenses) = 0").count() == len(ODD)
    assert scan_licenses(empty_docs).count() == 0


def test_licenses_side_by_side(spark):
    """Wherever two notices fall in the windows both are found, and nothing else."""
    texts = {"GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
             "BSD": NOTICES["BSD"][0], "MIT": NOTICES["MIT"][2]}
    groups = [("GPL-2.0", "GPL-3.0"), ("BSD", "MIT"), ("GPL-2.0",), ("GPL-3.0",)]
    rows = [(100 * k + i, "word " * i + " ".join(texts[n] for n in names) + " word" * 40)
            for k, names in enumerate(groups) for i in range(64)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["licenses"] == sorted(groups[r["doc_id"] // 100])


def test_every_notice_is_found_as_its_own_license(spark):
    rows = [(name, f"{_prose(1)} {text} {_prose(2)}") for name, texts in NOTICES.items() for text in texts]
    assert {"LGPL-2.1", "AGPL-3.0", "ISC", "EPL-2.0", "CC0-1.0"} <= set(NOTICES)
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        assert r["licenses"] == [r["doc_id"]]


def _page(i: int) -> str:
    return (f"<html><head><title>t</title><script>var a='<p>';</script></head><body><div>Our site</div>"
            f"<div><a href=x>one {i}</a> <a href=y>two</a></div><div><h1>Head {i}</h1><p>Body <b>bo</b>ld "
            f"&amp; {i}<p>more\n text {i}<div class='user comments'>nice {i}</div></div>"
            f"<div>All rights reserved</div></body>")


def test_page_texts(spark):
    pages = [_page(i) for i in range(9)]
    assert main_text(pages[3], induce(pages)) == "Head 3 Body bold & 3 more text 3"
    article = "<body><nav>menu</nav><article><h1>A</h1><p>b&nbsp;c</article><footer>f</footer>"
    rows = [(i, "http://a.example/x", p) for i, p in enumerate(pages)]
    rows += [(20, "http://b.example/", article), (21, None, None), (22, "not a url", ""),
             (23, "http://c.example/", "<div>" * 3000 + "deep"), (20, "http://b.example/", article)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and text[21] == text[22] == "" and text[20] == "A b c"
    assert text[3] == "Head 3 Body bold & 3 more text 3" and text[23] == "deep"


def test_pages_keep_all_paragraphs_without_an_article_element(spark):
    """The shortest page has one long paragraph; a second layout is on a few pages only."""
    def page(i: int, words: int, layout: str) -> str:
        return (f"<body><div class={layout}><div>Site of {layout}</div><div><h1>Head {i}</h1>"
                f"<p>{'long ' * words}{i}</p><p>short {i}</p><p>end {i}</p>"
                f"<form>send</form></div></div></body>")

    rows = [(i, "http://a.example/", page(i, 60 if i == 0 else 80 + i, "wide" if i < 40 else "slim"))
            for i in range(44)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in page_texts(pages).collect():
        i = r["page_id"]
        assert r["text"] == f"Head {i} {'long ' * (60 if i == 0 else 80 + i)}{i} short {i} end {i}"


def test_pages_lose_no_text_for_a_word_in_a_name():
    inner = ("<h2 id='how-to-search'>a</h2><section id=sharing>b</section><figure><table><tr><td>c</table>"
             "<figcaption>d</figcaption></figure><div class='comment-list'>no</div><div class=ad>no</div>"
             "<nav>no</nav><form>no</form><p>e")
    for tag in ("article class='post tag-search category-advertising'", "main", "div class='tag-search'"):
        page = f"<body class=has-sidebar><div class='site-footer'>no</div><{tag}>{inner}</{tag.split()[0]}>"
        assert main_text(page) == "a b c d e"


def test_pages_leave_out_parts_of_any_depth_and_keep_all_prose():
    parts = "<aside class=sidebar>no</aside><footer>no</footer><div class='cookie-notice'>no</div>"
    assert main_text(f"<main><article><header><h1>a</h1></header>b{parts}</article>{parts}</main>") == "a b"
    deep = "<div>" * 5000
    assert main_text(f"<article>a{deep}b<div class=comments>{deep}no{'</div>' * 10_001}c</article>") == "a b c"
    assert main_text("<article>a <math><mi>x</mi><mo>+</mo><mn>1</mn></math>"
                     "<section class=menu>soup</section></article>") == "a x+1 soup"
    pages = [f"<body><div><h2>About</h2><p>us</p></div><div><h2>Ingredients</h2><p>{i} eggs</p>"
             f"<p><a href=x>recipe {i}</a></p><ul><li><a href=y>menu {i}</a></ul></div>" for i in range(9)]
    assert main_text(pages[4], induce(pages)) == "Ingredients 4 eggs recipe 4"


def test_filtered_rules_take_no_longer(spark):
    """A filter on the result must not split a text again for each of its words."""
    docs = spark.createDataFrame([(i, " ".join(f"w{(i * k) % 9000}" for k in range(12_000)))
                                  for i in range(6)], "doc_id long, text string")
    times = []
    for rows in (apply_rules(docs), apply_rules(docs).where("NOT base_failed AND n_repeat_words >= 0")):
        rows.collect()
        start = time.monotonic()
        rows.collect()
        times.append(time.monotonic() - start)
    assert times[1] < 5 * times[0] + 2


def test_rows_with_ids_drops_no_match(spark):
    docs = spark.range(-3000, 3000).selectExpr("id AS doc_id", "'t' AS text").unionByName(
        spark.createDataFrame([(None, "t")], "doc_id long, text string"))
    ids = spark.range(-3000, 9000, 7).withColumnRenamed("id", "doc_id")
    found = rows_with_ids(docs, ids)
    assert sorted(r.doc_id for r in found.collect()) == list(range(-3000, 3000, 7))


def test_transducer_equals_the_library(tokenizer_dir, odd_docs, empty_docs):
    file = os.path.join(tokenizer_dir, queries.PIECE_MODEL)
    model = open(file, "rb").read()
    own, library = PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = [t or "" for _, t in ODD] + ["  two  spaces ", "aaaaaaa bbb", "http://a.b/c?d=1", _prose(9)]
    texts += ["".join(rng.choice("abdeinrst .,é\n") for _ in range(50)) for _ in range(300)]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text
    rows = encode_texts(odd_docs, file)
    assert rows.where("restored").count() == len(ODD) and encode_texts(empty_docs, file).count() == 0
