"""Attribute values: unquoting, true flags of dict text, and labels.

Attribute values are the text of Python literals: ``True``, ``u'free'``,
``'no'``, ``None`` or dict text such as ``{'garage': False, 'street': True}``.
Everything but the reading of dict text is a native Spark expression.
"""

from __future__ import annotations

import ast
import warnings
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def unquote_value(raw: Column) -> Column:
    """Strip one enclosing ``u'...'``, then one enclosing ``'...'``."""
    once = F.regexp_replace(raw, r"^u'(.*)'$", "$1")
    return F.regexp_replace(once, r"^'(.*)'$", "$1")


def is_kept_value(unquoted: Column) -> Column:
    """An attribute entry survives unless its unquoted value is NULL or exactly ``False``."""
    return F.coalesce(unquoted != F.lit("False"), F.lit(False))


def looks_like_dict(raw: Column) -> Column:
    return raw.startswith("{") & raw.endswith("}")


@lru_cache(maxsize=10_000)
def _true_keys(text: str) -> str | None:
    """Keys of a dict literal whose value equals True, or None if it is no dict literal."""
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)  # odd escapes in the data
            parsed = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(parsed, dict):
        return None
    # An escape can name half a surrogate pair, which no Spark string can hold.
    keys = ",".join(str(key) for key, value in parsed.items() if value == 1)
    return keys.encode("utf-8", "replace").decode()


@F.pandas_udf(ArrayType(StringType()))
def _true_keys_of_all(lists: pd.Series) -> pd.Series:
    return lists.map(lambda texts: None if texts is None else [
        None if t is None else _true_keys(t) for t in texts])


def nested_true_flags_of_all(raws: Column) -> Column:
    """``nested_true_flags`` of each text of an array."""
    return _true_keys_of_all(F.transform(raws, lambda raw: F.when(looks_like_dict(raw), raw)))


def nested_true_flags(raw: Column) -> Column:
    """Keys of a dict-text value whose value equals True, comma-joined in source order.

    The text is read by Python itself, in Arrow batches: what counts as a dict literal is the
    whole of Python's syntax for literals, which no pattern covers. Returns ``''`` for a dict with
    no such key and NULL when the value is not wrapped in braces or is no dict (for example
    truncated text). Nested dicts, strings such as ``'true'`` and ``None`` are not True.
    """
    return F.get(nested_true_flags_of_all(F.array(raw)), F.lit(0))


def attribute_label(key: Column, flags: Column) -> Column:
    """``key:flags`` when there are flags, else ``key``; lower-cased."""
    has_flags = F.coalesce(flags != F.lit(""), F.lit(False))
    return F.lower(F.when(has_flags, F.concat(key, F.lit(":"), flags)).otherwise(key))
