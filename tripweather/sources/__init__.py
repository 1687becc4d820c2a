"""Readers of the input tables and files, each with a declared schema."""

from tripweather.sources.tables import read_table

__all__ = ["read_table"]
