"""Spark-native analytics for local-business review exports.

The package reads business, member, review, check-in and tip exports, turns their
loosely typed fields (attribute maps, opening hours, packed lists) into typed
columns, and builds ranked reports, data-quality audits, graph measures,
approximate summaries, models and streaming aggregates on top of them.

Layout:

* ``sources``   -- declared schemas, export readers and the CSV report sink.
* ``functions`` -- ``Column -> Column`` building blocks (parsing, unquoting, sums).
* ``operators`` -- ``DataFrame -> DataFrame`` steps (aggregates, joins, graphs).
* ``plans``     -- named queries taking ``(spark, root)`` and the daily job.
* ``streaming`` -- Structured Streaming versions of the running totals.
"""

__version__ = "0.1.0"
