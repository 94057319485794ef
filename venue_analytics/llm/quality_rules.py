"""Heuristic quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish, Czech,
#: Swedish, Russian and Turkish; prose is full of them.
STOP_WORDS = """
the of and to in is that it for was with as at by this a an are be on or from
der die das und den von zu mit dem des ist nicht im sich ein eine auf in
de la le les et des du un une est que dans pour qui sur par au en
el los las y del se con una por para su es al lo como
il che di non per sono della gli
o os as do da não uma com
het een van niet dat zijn op
i w na z nie to się jest że do jak
a v je že se na s
och att det som är för på av
и в не на что с это как по
ve bir bu için ile da de
""".split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie between two bounds, both included."""

    measure: str
    least: float
    most: float


#: Measures are columns that ``with_measures`` adds.
RULES = (
    Rule("n_words", 50, 1_000_000),
    Rule("mean_word_chars", 2, 12),
    Rule("symbols_per_word", 0, 0.2),
    Rule("stop_word_share", 0.03, 1),
    Rule("capital_word_share", 0, 0.3),
    Rule("dup_line_share", 0, 0.5),
    Rule("repeat_word_share", 0, 0.5),
)


def _words(text: Column) -> Column:
    # Splitting leaves an empty string before leading and after trailing white space.
    return F.array_remove(F.split(text, SPACES), "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever Spark moves the expression.

    A plain column that is used inside a lambda is computed for every element again when a
    filter on the result is pushed down to its source.
    """
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(words: Column, span: int = 3) -> Column:
    """How many words lie in a ``span``-word window found twice or more in the array.

    Sorting the windows' hashes with their positions brings equal windows together in
    linearithmic time; neighbours are then compared word by word. Texts without equal hashes
    need no sorting.
    """
    def covered(words: Column, hashes: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce((a["hash"] == b["hash"]) & (F.slice(words, a["at"] + 1, span)
                                                          == F.slice(words, b["at"] + 1, span)),
                              F.lit(False))

        keys = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        found = _bound(keys, lambda s: F.filter(
            s, lambda k, i: same(k, F.get(s, i + 1)) | ((i > 0) & same(k, F.get(s, i - 1)))))
        return F.aggregate(
            F.sort_array(F.transform(found, lambda k: k["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(span), p + span - a["end"])).alias("n"),
                                  (p + span).alias("end")), lambda a: a["n"])

    def count(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - span),
                             lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(span)]))
        return F.when(F.size(words) > span, _bound(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(words, h)).otherwise(0)))

    return F.coalesce(_bound(words, count), F.lit(0)).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts and ratios of every whole text; NULL texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("doc_id", text.alias("_text"), _words(text).alias("_words"),
                       lines.alias("_lines"))
    stops = F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS)))
    counted = rows.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"), stops.alias("_stops"),
        F.regexp_count("_text", F.lit(r"\p{Lu}{2,}")).alias("_capitals"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("_stops", "n_words").alias("stop_word_share"),
        share("_capitals", "n_words").alias("capital_word_share"),
        share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdicts of every document, in one projection over its text.

    ``base_failed`` marks texts of fewer than 50 words and those of which more than half
    repeats. ``kept`` is true if that is not so and every rule holds.
    """
    measured = with_measures(docs)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passed = F.lit(True)
    for rule in rules:
        passed = passed & F.col(rule.measure).between(rule.least, rule.most)
    return measured.select("*", base.alias("base_failed"), (~base & passed).alias("kept"))
