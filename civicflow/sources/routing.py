"""Messages of one shared feed inserted into the staging table each belongs to.

``landing.route_by_table`` names each message's table. Here the messages are kept as they came, and
those of a known table also land as rows of that table, in its own columns and types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.capture import stamp_load_date
from civicflow.sources import landing
from civicflow.tables import STAGING_TABLES


def as_staging_rows(messages: DataFrame, table: str, clock: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, refused): messages of a staging table as its rows, stamped with the time of the load, and
    the messages that do not fit the table."""
    if table == "insured_transaction":
        decoded = landing.period_rows(messages)
        fits = F.col("reason").isNull()
        rows = landing.conform_period_rows(decoded.where(fits))
    else:
        decoded = landing.yearly_messages(messages)
        fits = F.col("fits")
        rows = decoded.where(fits)
    columns = STAGING_TABLES[table].column_names
    return stamp_load_date(rows.drop("Load_Date"), clock).select(*columns), decoded.where(~fits).select(*messages.columns)


def insert_routed(routed: DataFrame, folder: str, clock: dt.datetime | None = None) -> DataFrame:
    """Insert routed messages into their staging tables; table_name, row_count: messages per table.

    Below ``folder``, which must be new, ``messages`` holds every message by table (those of no table
    under the NULL partition, the quarantine), ``<table>`` the typed rows, and ``refused/<table>``
    messages with a missing key or a value that does not convert. These count as routed, too."""
    routed.write.mode("errorifexists").partitionBy("table_name").parquet(f"{folder}/messages")
    held = routed.sparkSession.read.schema(routed.schema).parquet(f"{folder}/messages")
    for table in landing.BUS_TABLES:
        rows, refused = as_staging_rows(held.where(F.col("table_name") == table), table, clock)
        rows.write.mode("errorifexists").parquet(f"{folder}/{table}")
        refused.write.mode("errorifexists").parquet(f"{folder}/refused/{table}")
    return held.where(F.col("table_name").isNotNull()).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
