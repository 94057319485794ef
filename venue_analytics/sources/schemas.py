"""Declared schemas of the five exports and of what is delivered after them.

Declaring the schema avoids a full pass over each file to infer it, fixes the
column order the reports rely on, and keeps types stable from one day's export
to the next (a file whose stars are all whole numbers still reads as double).
Every field is nullable: a reader cannot enforce NOT NULL on raw text.
"""

from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType)

_S, _F, _I, _L, _D = StringType(), FloatType(), IntegerType(), LongType(), DoubleType()


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _struct(
    ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("latitude", _F), ("longitude", _F), ("stars", _F),
    ("review_count", _I), ("is_open", _I), ("attributes", MapType(_S, _S, True)),
    ("categories", _S), ("hours", MapType(_S, _S, True)),
)

# The eleven kinds of compliment a member can receive, in export order.
COMPLIMENT_COLUMNS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]

REVIEWER = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _I), ("member_since", _S),
    ("friends", _S), ("useful", _I), ("funny", _I), ("cool", _I), ("fans", _I),
    ("elite", _S), ("average_stars", _F),
    *[(name, _I) for name in COMPLIMENT_COLUMNS],
)

REVIEW = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
    ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S), ("date", _S),
)

CHECKIN = _struct(("business_id", _S), ("date", _S))

TIP = _struct(
    ("user_id", _S), ("business_id", _S), ("text", _S), ("date", _S),
    ("compliment_count", _I),
)

# Later exports: each listing row again whenever it changed. A greater version is newer.
BUSINESS_DELIVERY = _struct(("version", _L), ("exported_at", _S),
                            *[(f.name, f.dataType) for f in BUSINESS])

# Reviews, tips and check-ins written after the exports, in numbered deliveries.
ACTIVITY = _struct(
    ("event_id", _S), ("delivery", _L), ("kind", _S), ("business_id", _S), ("user_id", _S),
    ("stars", _D), ("text", _S), ("date", _S),
)

SCHEMAS = {
    "business": BUSINESS,
    "reviewer": REVIEWER,
    "review": REVIEW,
    "checkin": CHECKIN,
    "tip": TIP,
    "business_delivery": BUSINESS_DELIVERY,
    "activity": ACTIVITY,
}
