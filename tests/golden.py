"""A small hand-computed set of listings, check-ins, reviews and members.

The rows are made up for the tests; expected results were worked out by hand.
"""

from __future__ import annotations

from venue_analytics.sources.schemas import BUSINESS, CHECKIN, REVIEW, REVIEWER

B1_ATTRS = {"WiFi": "u'free'", "Parking": "{'street': True, 'lot': True}", "TakeOut": "False"}
FIVE_DAYS = {d: "9:0-17:0" for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]}


def _business(bid, is_open, categories, attributes, hours):
    return (bid, f"name {bid}", "1 Main St", "Town", "ST", "00001", 1.0, 2.0, 4.0, 10, is_open,
            attributes, categories, hours)


BUSINESS_ROWS = [
    _business("b1", 1, "Food, Coffee & Tea", B1_ATTRS, FIVE_DAYS),
    _business("b2", 1, "Bars", {"Alcohol": "'full_bar'"},
              {"Friday": "22:0-2:0", "Saturday": "22:0-2:0"}),
    _business("b3", 1, "Gas", {"Parking": "{'lot': False}"},
              {d: "0:0-0:0" for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                      "Saturday", "Sunday"]}),
    _business("b4", 0, "Food", {"Noise": "None"},
              {d: "8:30-18:15" for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]}),
    _business("b5", 1, "Food", {"TakeOut": "False", "Delivery": "u'False'"}, FIVE_DAYS),
    _business("b6", 1, None, B1_ATTRS, FIVE_DAYS),
    _business("b7", 1, "Food", B1_ATTRS, None),
    _business("b8", 1, "Food", None, FIVE_DAYS),
    _business("b9", 1, "Food", {"TakeOut": "True"}, {"Monday": "closed"}),
    _business(None, 1, "Food", B1_ATTRS, FIVE_DAYS),
]

CHECKIN_ROWS = [
    ("b1", "2020-01-02 10:00:00, 2019-05-01 08:00:00,2021-03-04 12:30:00"),
    ("b2", "2020-06-01 23:00:00"),
    ("b3", "2020-01-01 00:00:00, 2020-01-02 00:00:00"),
    ("b4", "2018-01-01 09:00:00"),
    ("b5", "2018-02-01 09:00:00"),
    ("b9", ""),
]

REVIEW_ROWS = [
    ("r1", "u1", "b1", 5.0, 2, 0, 1, "great", "2020-01-01 10:00:00"),
    ("r2", "u1", "b1", 3.0, 1, 1, 0, "fine", "2020-02-01 10:00:00"),
    ("r3", "u2", "b4", 4.0, 0, 0, 0, "good", "2020-03-01 10:00:00"),
    ("r3", "u2", "b4", 4.0, 0, 0, 0, "good", "2020-03-01 10:00:00"),
    ("r4", "u3", "b9", 2.0, 1, 0, None, "meh", "2020-04-01 10:00:00"),
    ("r5", "u2", "b5", 1.0, 0, 0, 0, "bad", "2020-05-01 10:00:00"),
]


def _member(uid, friends, useful, funny, cool, compliment):
    return (uid, f"name {uid}", 1, "2010-01-01 00:00:00", friends, useful, funny, cool, 0, "",
            3.5, *([compliment] * 11))


REVIEWER_ROWS = [
    _member("u1", "u2, u3, u4", 1, 2, 3, 1),
    _member("u2", "None", 0, 0, 0, 0),
    _member("u3", None, 1, None, 1, 0),
    _member("u4", "u1, u2", 0, 0, 0, 0),
]


def frames(spark):
    return (spark.createDataFrame(BUSINESS_ROWS, BUSINESS),
            spark.createDataFrame(CHECKIN_ROWS, CHECKIN),
            spark.createDataFrame(REVIEW_ROWS, REVIEW),
            spark.createDataFrame(REVIEWER_ROWS, REVIEWER))
