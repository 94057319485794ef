"""Declared schemas, export readers and the report sink."""

from venue_analytics.sources.exports import load_table, read_export
from venue_analytics.sources.schemas import SCHEMAS
from venue_analytics.sources.sinks import read_report_csv, write_report_csv

__all__ = ["SCHEMAS", "load_table", "read_export", "read_report_csv", "write_report_csv"]
