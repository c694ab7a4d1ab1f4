"""Column expressions. All are Spark built-ins and none depends on the session time zone."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Explode each input row into one output row per mapping. All mappings must have the same keys."""
    structs = (
        struct(*(as_column(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return inline(array(*structs))


def constant_structs(rows: Sequence[Mapping[str, object]], fields_ddl: str) -> Column:
    """Build a literal array of structs with the given DDL fields from JSON-serializable rows."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields_ddl}>>")
