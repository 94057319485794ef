"""Structured Streaming versions of the running totals.

Exports that land as files in a folder are read with ``readStream`` and a
declared schema; aggregates keep their state in the query's checkpoint, so a
restarted query resumes where it stopped without losing or repeating rows.
"""
