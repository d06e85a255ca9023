"""Catalog ingestion: status filter and cleaning of part, maker and description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_description, clean_manufacturer, clean_part_number

STATUS_COLUMN = "inventory_item_status_code"
INACTIVE = "Inactive"


def drop_inactive(df: DataFrame, status_col: str = STATUS_COLUMN) -> DataFrame:
    """Drop rows whose status is exactly 'Inactive'.

    The comparison is exact and untrimmed: null, 'inactive' and ' Inactive '
    stay.  A table without the status column is returned unchanged.
    """
    if status_col not in df.columns:
        return df
    return df.where(~F.col(status_col).eqNullSafe(F.lit(INACTIVE)))


def clean_catalog(df: DataFrame, part_col: str = "mfg_part_number",
                  maker_col: str = "manufacturer_name",
                  description_col: str = "item_description") -> DataFrame:
    """Clean part number, manufacturer and description in place, where present."""
    rules = {part_col: clean_part_number, maker_col: clean_manufacturer,
             description_col: clean_description}
    return df.withColumns({c: f(F.col(c)) for c, f in rules.items() if c in df.columns})


def ingest_catalog(df: DataFrame) -> DataFrame:
    """Active catalog rows with cleaned part number, manufacturer and description."""
    return clean_catalog(drop_inactive(df))
