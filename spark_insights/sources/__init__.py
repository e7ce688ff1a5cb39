"""Readers and writers: typed table scans, CSV, text lines, HTML tables and lexicons."""

from spark_insights.sources.tables import SCHEMAS, read_table, validate_schema

__all__ = ["SCHEMAS", "read_table", "validate_schema"]
