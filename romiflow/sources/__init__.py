"""Source tables: declared schemas, readers, typing and sinks."""

from romiflow.sources.tables import SOURCES, read_source, read_sources

__all__ = ["SOURCES", "read_source", "read_sources"]
