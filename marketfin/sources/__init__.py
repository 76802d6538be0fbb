"""Raw exports, table schemas and the warehouse."""

from marketfin.sources.raw import (RAW_TABLES, RawTables, ingest_raw,
                                   load_raw_tables, read_raw_csv)
from marketfin.sources.schemas import TABLES, conform, schema_of
from marketfin.sources.warehouse import Warehouse, read_table, register_views

__all__ = ["RAW_TABLES", "RawTables", "TABLES", "Warehouse", "conform",
           "ingest_raw", "load_raw_tables", "read_raw_csv", "read_table",
           "register_views", "schema_of"]
