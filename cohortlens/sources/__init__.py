"""Typed sources and sinks: table loading, readers, and writers with read-back."""

from cohortlens.sources.tables import SCHEMAS, Tables, load_table

__all__ = ["SCHEMAS", "Tables", "load_table"]
