"""Column functions against their rules, with ANSI mode on and off."""

from __future__ import annotations

import ast
import random

import pytest
from pyspark.sql import functions as F

from venue_analytics.functions.attributes import (attribute_label, is_kept_value,
                                                  nested_true_flags, unquote_value)
from venue_analytics.functions.clock import (clock_minutes, duration_minutes, format_clock,
                                             minutes_to_hours, range_end, range_start)
from venue_analytics.functions.lists import (category_list, elite_years, friend_count,
                                             is_timestamp_text)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


ATTRIBUTE_CASES = [
    ("True", "True", None, "key"),
    ("False", "False", None, None),
    ("'False'", "False", None, None),
    ("u'False'", "False", None, None),
    ("u'no'", "no", None, "key"),
    ("'no'", "no", None, "key"),
    ("None", "None", None, "key"),
    (None, None, None, None),
    ("{'garage': False, 'street': True, 'lot': True}", None, "street,lot", "key:street,lot"),
    ("{u'valet': None, u'lot': True}", None, "lot", "key:lot"),
    ("{'a': 1, 'b': 0, 'c': 1.0, 'd': 10}", None, "a,c", "key:a,c"),
    ("{'a': {'b': True}, 'c': True}", None, "c", "key:c"),
    ("{}", None, "", "key"),
    ("{'a': False}", None, "", "key"),
    ("{'a': 'true'}", None, "", "key"),
    ("{broken}", None, None, "key"),
    ("{'lot': False, 'valet'", None, None, "key"),
]


def test_attribute_vectors(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in ATTRIBUTE_CASES], "raw string")
    unq = unquote_value(F.col("raw"))
    flags = nested_true_flags(F.col("raw"))
    got = df.select(unq.alias("u"), flags.alias("f"),
                    F.when(is_kept_value(unq), attribute_label(F.lit("Key"), flags)).alias("l")
                    ).collect()
    for (raw, unquoted, want_flags, want_label), row in zip(ATTRIBUTE_CASES, got):
        if unquoted is not None:
            assert row["u"] == unquoted, raw
        assert row["f"] == want_flags, raw
        assert row["l"] == want_label, raw


def _random_literal(rng: random.Random, depth: int = 0):
    keys = rng.sample(["lot", "street", "garage", "valet", "validated", "a b", "x'y"],
                      rng.randint(0, 5))
    parts = []
    values = {}
    for key in keys:
        choice = rng.choice(["True", "False", "None", "1", "0", "1.0", "2", "'true'", "u'True'",
                             "'x'", "[True, False]", "nested"])
        if choice == "nested":
            choice = _random_literal(rng, depth + 1) if depth < 2 else "True"
        prefix = rng.choice(["", "u"])
        quoted = repr(key) if "'" not in key else '"' + key + '"'
        parts.append(f"{prefix}{quoted}: {choice}")
        values[key] = choice
    return "{" + ", ".join(parts) + "}"


def _python_flags(text: str):
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        parsed = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError):
        return None
    if not isinstance(parsed, dict):
        return None
    return ",".join(k for k, v in parsed.items() if v == True)


def test_flags_match_python_literals(spark):
    rng = random.Random(1234)
    texts = [_random_literal(rng) for _ in range(400)]
    texts += [t[: rng.randint(1, max(1, len(t) - 1))] for t in texts[:100]]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(nested_true_flags(F.col("raw"))).collect()]
    for text, flags in zip(texts, got):
        assert flags == _python_flags(text), text


def test_flags_follow_python_syntax(spark):
    texts = ["{'a': true}", "{'a': null}", "{'a': True} {'b': True}", "{'a': True,}", "{,}", "{}",
             "{'a': (True), 'b': True}", "{'a': +1}", "{'a': True, 'a': False}", "{'a': (True,)}",
             "{'a': False, 'b': True, 'a': True}", "{'a' : {'b': (1, [True])}, 'c':1.0}", "{'a'}",
             "{'a': 01}", "{'it\\'s': True}", "{'a': '}', 'b': True}", "{'a': True 'b': True}",
             "{'a': 'x: True', \"b\": 1e0}", "{'" + "long " * 20000 + "': True}",
             "{'a': 0x1}", "{'a': 1_0, 'b': True}", "{'a': b'x', 'b': True}", "{'a': 'x' 'y', 'b': True}",
             "{(1, 2): 3, 'b': True}", "{'a': " + "[" * 50 + "]" * 50 + ", 'b': True}", "{[1]: True}",
             "{1.0: True, 1: False}", "{'\\u00e9\\x41': True}", "{'\\d': True}", "{'a': 1+0j}", "{**{}}",
             "{'a': " + "(" * 5000 + "}", "{'a': True, # b\n 'c': 1}", "{'a\x00': True}"]
    df = spark.createDataFrame([(t,) for t in [*texts, "{1: True}"]], "raw string")
    *got, number = [r[0] for r in df.select(nested_true_flags(F.col("raw"))).collect()]
    assert got == [_python_flags(t) for t in texts]
    assert number == "1"


def test_half_a_surrogate_pair_in_a_key_is_replaced(spark):
    df = spark.createDataFrame([(r"{'a\ud800': True}",), (None,)], "raw string")
    assert [r[0] for r in df.select(nested_true_flags(F.col("raw"))).collect()] == ["a?", None]


CLOCK_CASES = [
    ("9:0-17:0", "09:00", "17:00", 8.0, 8.0),
    ("8:30-18:15", "08:30", "18:15", 9.75, 9.75),
    ("22:0-2:0", "22:00", "02:00", 20.0, 4.0),
    ("11:0-0:0", "11:00", "00:00", 11.0, 13.0),
    ("0:0-0:0", "00:00", "00:00", 0.0, 24.0),
    ("9:0", "09:00", None, None, None),
    ("9:0-24:0", "09:00", None, None, None),
    ("closed", None, None, None, None),
    ("10:00 - 18:00", None, None, None, None),
    ("9:60-17:0", None, "17:00", None, None),
    ("", None, None, None, None),
]


def test_clock_vectors(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in CLOCK_CASES], "v string")
    start, end = clock_minutes(range_start(F.col("v"))), clock_minutes(range_end(F.col("v")))
    got = df.select(format_clock(start), format_clock(end),
                    minutes_to_hours(duration_minutes(start, end)),
                    minutes_to_hours(duration_minutes(start, end, wrap_midnight=True))).collect()
    for case, row in zip(CLOCK_CASES, got):
        assert tuple(row) == case[1:], case[0]


def test_clock_against_integer_arithmetic(spark):
    values = [f"{h}:{m}" for h in range(0, 26) for m in (0, 5, 59, 60)] + ["07:05", "7:5", "x:1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clock_minutes(F.col("v"))).collect()]
    for v, minutes in zip(values, got):
        h, _, m = v.partition(":")
        ok = h.isdigit() and m.isdigit() and len(h) <= 2 and len(m) <= 2 \
            and int(h) <= 23 and int(m) <= 59
        assert minutes == (int(h) * 60 + int(m) if ok else None), v


def test_list_vectors(spark, ansi):
    df = spark.createDataFrame(
        [("Food, Coffee & Tea", "2019,20,20,2021", "a, b, c"),
         ("A,B", "2019,2020,2021", "a,b"),
         ("X, ", "", "None"),
         ("Ü, b", None, ""),
         ("x", "20,20", None)], "c string, e string, f string")
    got = df.select(category_list(F.col("c")), elite_years(F.col("e")),
                    friend_count(F.col("f")), friend_count(F.col("f"), True)).collect()
    assert [tuple(r) for r in got] == [
        (["food", "coffee & tea"], ["2019", "2020", "2021"], 3, 3),
        (["a,b"], ["2019", "2020", "2021"], 1, 1),
        (["x", ""], [""], 1, 0),
        (["ü", "b"], None, 1, 0),
        (["x"], ["2020"], -1, 0),
    ]


def test_timestamp_text(spark, ansi):
    values = ["2020-01-02 10:00:00", "2020-02-30 10:00:00", "", "2020-01-02", " 2020-01-02 10:00:00",
              "2020-01-02 24:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_timestamp_text(F.col("v"))).collect()]
    assert got == [True, False, False, False, False, False]
