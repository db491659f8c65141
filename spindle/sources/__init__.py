"""Readers and writers: Parquet tables with explicit schemas, text formats and LibSVM."""

from spindle.sources.tables import (
    BASKETS_SCHEMA,
    CATALOG_SCHEMA,
    MAIL_SCHEMA,
    POINTS_SCHEMA,
    RATINGS_SCHEMA,
    read_table,
)

__all__ = [
    "BASKETS_SCHEMA",
    "CATALOG_SCHEMA",
    "MAIL_SCHEMA",
    "POINTS_SCHEMA",
    "RATINGS_SCHEMA",
    "read_table",
]
