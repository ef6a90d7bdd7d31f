"""Readers and writers: raw tables, validated ingestion, the partitioned
curated dataset, the flat run log and storage measurement."""

from touchline.sources.tables import (
    MATCH_COLUMNS,
    load_table,
    read_matches,
    read_ratings,
    table_path,
    workspace,
)

__all__ = [
    "MATCH_COLUMNS",
    "load_table",
    "read_matches",
    "read_ratings",
    "table_path",
    "workspace",
]
