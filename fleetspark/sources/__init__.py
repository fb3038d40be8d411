"""Readers for the engine's input tables, with declared schemas."""

from fleetspark.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
