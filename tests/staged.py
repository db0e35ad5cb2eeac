"""Small staging tables from made-up rows."""

from __future__ import annotations

from decimal import Decimal

from civicflow.tables import TableSpec


def staged(spark, spec: TableSpec, rows: list[dict]):
    """Rows of a staging table that name only some of its columns; the others are NULL."""
    def value(row: dict, name: str, kind: str):
        found = row.get(name)
        return Decimal(str(found)) if found is not None and kind.startswith("decimal") else found

    return spark.createDataFrame([tuple(value(row, *column) for column in spec.columns) for row in rows],
                                 ", ".join(f"`{name}` {kind}" for name, kind in spec.columns))
