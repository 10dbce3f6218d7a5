"""Readers, current-state views of versioned fact tables and stored tables."""

from almanac.sources.csv import read_games_csv, read_names_csv
from almanac.sources.store import TableStore, storage_root
from almanac.sources.tables import (
    GAMES_SCHEMA,
    NAMES_SCHEMA,
    current_payments,
    current_rentals,
    latest_per_key,
    read_table,
)

__all__ = [
    "GAMES_SCHEMA",
    "NAMES_SCHEMA",
    "TableStore",
    "current_payments",
    "current_rentals",
    "latest_per_key",
    "read_games_csv",
    "read_names_csv",
    "read_table",
    "storage_root",
]
