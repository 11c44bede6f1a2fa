"""Result table stores backed by a directory, the Spark catalog or a JDBC database."""

from wiretally.sinks.catalog import CatalogStore
from wiretally.sinks.folder import FolderStore, scratch_store
from wiretally.sinks.jdbc import JdbcStore
from wiretally.sinks.store import Store

__all__ = ["CatalogStore", "FolderStore", "JdbcStore", "Store", "scratch_store"]
