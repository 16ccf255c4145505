"""Readers of the input tables under declared schemas, and the table store that
jobs write to (versioned snapshots that readers only see once complete, and keyed tables
that many runs update)."""

from finstat.sources.tables import read_input, read_pages, read_documents, read_table, read_price_csv
from finstat.sources.store import Store, default_store, checkpoint_root
from finstat.sources.keyed import KeyedTable

__all__ = ["read_input", "read_documents", "read_table", "read_price_csv",
           "Store", "KeyedTable", "default_store", "checkpoint_root"]
