"""The type that all values of a text column fit, and reading the column as that type.

Types are merged by one aggregate over all files, so neither the order of
files nor how they are dealt to tasks matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .reports import py_strip

BOOLEAN, BIGINT, DOUBLE, STRING = "BOOLEAN", "BIGINT", "DOUBLE", "STRING"
# In the order in which a column takes the first type that fits.
TYPES = (BOOLEAN, BIGINT, DOUBLE)

WHOLE_NUMBER = "^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A zero before another whole digit: such values are ids, and would lose it as numbers.
LEADING_ZERO = "^[+-]?0[0-9]"


def fits(value: Column, data_type: str) -> Column:
    """Whether a text value can be read as the type without losing anything but its spelling."""
    text = py_strip(value)
    whole = text.rlike(WHOLE_NUMBER)
    if data_type == BOOLEAN:
        return F.lower(text).isin("true", "false")
    in_range = text.try_cast("bigint").isNotNull()
    kept = ~text.rlike(LEADING_ZERO)
    return kept & (whole & in_range if data_type == BIGINT else text.rlike(NUMBER) & (~whole | in_range))


def merged_type(value: Column) -> Column:
    """Aggregate: the first type that all non-null values fit; ``STRING`` without values."""
    all_fit = [F.when(F.bool_and(F.when(value.isNotNull(), fits(value, data_type))), F.lit(data_type)) for data_type in TYPES]
    return F.coalesce(*all_fit, F.lit(STRING))


def read_as(value: Column, data_type: str) -> Column:
    """The value as a type that it fits."""
    return value if data_type == STRING else py_strip(value).cast(data_type)


def with_types(table: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with each of the text columns read as the type that all its values fit."""
    quoted = {name: F.col("`" + name.replace("`", "``") + "`") for name in columns}
    if not columns:
        return table
    found = table.agg(*[merged_type(column).alias(f"t{i}") for i, column in enumerate(quoted.values())]).first()
    return table.withColumns({name: read_as(column, found[i]) for i, (name, column) in enumerate(quoted.items())})
