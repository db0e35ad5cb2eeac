"""Messages of a shared feed landing in their staging tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from civicflow.sources import landing, routing
from civicflow.tables import STAGING_TABLES

CLOCK = dt.datetime(2026, 3, 1, 4, 5, 6)
PERIOD, YEARLY = "ssc.insured_transaction", "ssc.insured_yearly_salary"


def test_messages_land_as_typed_rows_of_their_table(spark, scratch):
    # made up for the test, some deliberately unfit
    values = [
        (PERIOD, '{"Social_Security_Number":7,"Start_Date":"2020-01-31","Salary_Amount":10.5,"message_num":3}'),
        (PERIOD, '{"Social_Security_Number":8,"Start_Date":"2020-02-30"}'),
        (PERIOD, "{broken"),
        (YEARLY, '{"Social_Security_Number":7,"Salary_Year":2020,"Salary_Amount":"junk"}'),
        (YEARLY, '{"Salary_Year":2020}'),
        (YEARLY, None),
        ("ssc.unknown", "{}"),
    ]
    feed = spark.createDataFrame(
        [(topic, 0, i, "1", value, None) for i, (topic, value) in enumerate(values)],
        "topic string, bus_partition int, bus_offset long, msg_key string, msg_value string, publish_ts timestamp_ntz")
    counts = routing.insert_routed(landing.route_by_table(feed), f"{scratch}/routed", CLOCK)
    assert {tuple(r) for r in counts.collect()} == {("insured_transaction", 2), ("insured_yearly_salary", 2)}

    stored = {table: spark.read.parquet(f"{scratch}/routed/{table}") for table in landing.BUS_TABLES}
    for table, rows in stored.items():
        assert rows.dtypes == [(name, kind) for name, kind in STAGING_TABLES[table].columns]
    assert [tuple(r) for r in stored["insured_transaction"].collect()] == [
        (Decimal(7), dt.date(2020, 1, 31), None, Decimal("10.5"), CLOCK, 3)]
    assert [tuple(r) for r in stored["insured_yearly_salary"].collect()] == [(Decimal(7), Decimal(2020), None, CLOCK)]

    refused = [r.bus_offset for table in landing.BUS_TABLES
               for r in spark.read.parquet(f"{scratch}/routed/refused/{table}").collect()]
    assert refused == [1, 4]
    kept = spark.read.parquet(f"{scratch}/routed/messages")
    assert sorted(r.bus_offset for r in kept.where("table_name IS NULL").collect()) == [2, 5, 6]


def test_a_feed_without_known_tables_only_fills_the_quarantine(spark, scratch):
    feed = spark.createDataFrame(
        [("other", 0, 0, "1", "{}", None)],
        "topic string, bus_partition int, bus_offset long, msg_key string, msg_value string, publish_ts timestamp_ntz")
    assert routing.insert_routed(landing.route_by_table(feed), f"{scratch}/routed").collect() == []
