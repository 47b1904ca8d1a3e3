"""Reading, loading and writing the healthcare tables."""

from carelake.sources.schemas import SCHEMAS, TABLE_NAMES
from carelake.sources.tables import CareTables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "CareTables", "read_table"]
