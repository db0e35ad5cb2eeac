"""Deletions at the source carried into Gold yearly salaries.

Events are upserts and deletes of one person's salary of a year. The newest event of a pair decides
whether Gold has it: a delete beats an upsert of the same time, and a later upsert creates the pair
again. Deletes are kept beside Gold, so an older upsert that arrives afterwards stays without effect, and
any split of the events into loads gives the same Gold. Every load publishes a version of its own;
earlier ones keep the rows that were deleted later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import layers
from civicflow.operators.newest import DELETED, NewestTable

ENTITY, TABLE = "ssc", "current_yearly_salary"
KEYS = ["Social_Security_Number", "Salary_Year"]
EVENTS = f"Social_Security_Number bigint, Salary_Year decimal(4,0), Salary_Amount decimal(9,1), Load_Date timestamp_ntz, {DELETED} boolean"


def load_events(spark: SparkSession, events: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """Merge events (the columns of EVENTS) and publish Gold for the day of ``run_ts``; Gold as published.

    A load that failed can be repeated with a later ``run_ts``."""
    state = NewestTable(spark, f"{root.rstrip('/')}/{ENTITY}/{TABLE}_events", EVENTS, KEYS, ["Load_Date", DELETED, "Salary_Amount"])
    state.merge(events, state.next_batch())
    path, _ = layers.gold_publish(state.read(), root, ENTITY, TABLE, run_ts)
    return spark.read.parquet(path)
