"""Readers and writers: typed table scans, delimited text, catalog tables."""

from tidepool.sources.tables import SCHEMAS, read_table
