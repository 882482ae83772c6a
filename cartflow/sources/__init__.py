"""Readers for the raw sources: Parquet tables and the delimited, JSON and log exports."""

from cartflow.sources.tables import ShopSources, read_source

__all__ = ["ShopSources", "read_source"]
