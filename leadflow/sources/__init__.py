"""Typed table scans and the sequencer export source."""

from leadflow.sources.export import flatten_pages, ingest_pages, latest_items
from leadflow.sources.tables import SCHEMAS, Tables, conform, read_table, schema_of

__all__ = ["SCHEMAS", "Tables", "conform", "flatten_pages", "ingest_pages", "latest_items", "read_table", "schema_of"]
