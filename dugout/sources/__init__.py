"""Where the record tables come from and where curated tables go."""

from dugout.sources.schemas import KEY_COLUMNS, RECORD_TABLES, SCHEMAS
from dugout.sources.tables import SchemaMismatch, TableSet

__all__ = ["KEY_COLUMNS", "RECORD_TABLES", "SCHEMAS", "SchemaMismatch", "TableSet"]
