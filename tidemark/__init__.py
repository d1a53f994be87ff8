"""Table replication, SCD Type 2 history and reconciliation on PySpark."""

from tidemark.config import ReplicationConfig, TableFilter
from tidemark.model import TableSpec
from tidemark.operators.history import build_history, current_state
from tidemark.plans.history_tables import HistoryTables
from tidemark.replica import Replica
from tidemark.runtime import build_session
from tidemark.sinks.publication import Publication
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.base import Source
from tidemark.sources.folder import FolderSource
from tidemark.sources.jdbc import JdbcSource
from tidemark.sources.metastore import MetastoreSource

__all__ = [
    "FolderSource",
    "HistoryTables",
    "JdbcSource",
    "MetastoreSource",
    "Publication",
    "Replica",
    "ReplicationConfig",
    "Source",
    "TableFilter",
    "TableSpec",
    "Warehouse",
    "build_history",
    "build_session",
    "current_state",
]
