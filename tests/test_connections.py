"""What is passed to Spark's JDBC and Kafka sources; no database or bus is started."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from civicflow import session
from civicflow.operators import layers
from civicflow.sources import connections
from civicflow.sources.staging import EmptySourceError
from civicflow.tables import INSURED_INFO, PERSONAL_INFO


class Recorder:
    """Stands in for a reader or writer and keeps what it is told."""

    def __init__(self, result=None):
        self.told, self.result = {}, result

    def format(self, name):
        return self.option("format", name)

    def mode(self, name):
        return self.option("mode", name)

    def option(self, name, value):
        self.told[name] = value
        return self

    def options(self, **more):
        self.told |= more
        return self

    def load(self):
        return self.result

    save = load


class Rows:
    """A frame that only knows its columns."""

    def __init__(self, *columns):
        self.columns, self.write = list(columns), Recorder()

    def select(self, *columns):
        self.columns = list(columns)
        return self


def test_parallel_database_read():
    reader = Recorder()
    connections.read_database(SimpleNamespace(read=reader), "jdbc:x", PERSONAL_INFO, dt.date(1950, 1, 1),
                              dt.date(2020, 1, 1), user="reader")
    assert reader.told == {
        "format": "jdbc", "url": "jdbc:x", "dbtable": "personal_info", "user": "reader", "partitionColumn": "Birth_Date",
        "fetchsize": "5000", "numPartitions": "15", "lowerBound": "1950-01-01", "upperBound": "2020-01-01"}


def test_database_read_without_bounds_is_one_query():
    reader = Recorder()
    connections.read_database(SimpleNamespace(read=reader), "jdbc:x", INSURED_INFO)
    assert reader.told == {"format": "jdbc", "url": "jdbc:x", "dbtable": "insured_info", "fetchsize": "5000"}


class Found:
    """A loaded query with one row."""

    def __init__(self, *row):
        self.first = lambda: row


def test_the_database_looks_up_the_bounds():
    readers = [Recorder(Found(3, 90)), Recorder("rows")]
    bounds, rows = readers

    class Session:
        read = property(lambda self: readers.pop(0))

    assert connections.scan_database(Session(), "jdbc:x", INSURED_INFO, 4, user="reader") == "rows"
    assert bounds.told == {
        "format": "jdbc", "url": "jdbc:x", "user": "reader",
        "query": "SELECT min(Social_Security_Number) AS low_bound, max(Social_Security_Number) AS up_bound FROM insured_info"}
    assert {name: rows.told[name] for name in ("lowerBound", "upperBound", "numPartitions", "user")} == {
        "lowerBound": "3", "upperBound": "90", "numPartitions": "4", "user": "reader"}


def test_a_database_table_without_split_values_is_refused():
    with pytest.raises(EmptySourceError, match="insured_info"):
        connections.scan_database(SimpleNamespace(read=Recorder(Found(None, None))), "jdbc:x", INSURED_INFO)


def test_catalog_and_store_settings():
    assert session.catalog_options("lake", "s3a://gold/")["spark.sql.catalog.lake.warehouse"] == "s3a://gold/"
    assert "spark.hadoop.fs.s3a.access.key" not in session.object_store_options("https://store")
    # made-up keys
    keyed = session.object_store_options("https://store", "some-id", "some-key")
    assert (keyed["spark.hadoop.fs.s3a.access.key"], keyed["spark.hadoop.fs.s3a.secret.key"]) == ("some-id", "some-key")


def test_a_day_is_replaced_in_the_catalog():
    told = []
    table = SimpleNamespace(createOrReplace=lambda: told.append("replaced"))
    rows = SimpleNamespace(writeTo=lambda name: told.append(name) or table)
    layers.gold_publish_to_catalog(rows, "lake", "ssc", "salaries", dt.date(2026, 3, 1))
    assert told == ["lake.ssc.salaries.`2026`.`3`.`1`", "replaced"]


def test_database_rows_are_only_appended():
    rows = Rows("extra", "Load_Date", "Social_Security_Number")
    connections.append_to_database(rows, "jdbc:x", INSURED_INFO)
    assert rows.columns == ["Social_Security_Number", "Load_Date"]
    assert rows.write.told == {
        "format": "jdbc", "url": "jdbc:x", "dbtable": "insured_info", "batchsize": "10000", "mode": "append"}


def test_bus_read_and_columns(spark):
    records = spark.createDataFrame(
        [(bytearray(b"7"), bytearray(b"{}"), "ssc.a", 1, 5, dt.datetime(2026, 1, 1))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    reader = Recorder(records)
    got = connections.read_bus(SimpleNamespace(readStream=reader), "host:1", ["ssc.a", "ssc.b"], 500)
    assert reader.told == {
        "format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "ssc.a,ssc.b",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    assert [tuple(r) for r in got.collect()] == [("ssc.a", 1, 5, "7", "{}", dt.datetime(2026, 1, 1))]
