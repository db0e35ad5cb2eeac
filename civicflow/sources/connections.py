"""Reading and writing staging tables in a database, and messages on a Kafka bus.

Both go through Spark's own data sources; the driver jar of the database and Spark's Kafka package
must be on the session's class path. Credentials and further settings are passed as options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.staging import EmptySourceError
from civicflow.tables import TableSpec


def read_database(spark: SparkSession, url: str, spec: TableSpec, low=None, high=None, splits: int = 15,
                  **options: str) -> DataFrame:
    """A staging table over JDBC, read by ``splits`` parallel range queries on its split column
    between ``low`` and ``high`` (``scan_database`` looks them up), or by one query without them.

    The bounds only share out the work: rows outside them and rows without a value are read too.
    Rows are fetched 5,000 at a time unless ``fetchsize`` says otherwise."""
    options = {"fetchsize": "5000"} | options
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", spec.name).options(**options)
    if low is not None and high is not None:
        reader = reader.option("partitionColumn", spec.split_column).option("numPartitions", str(splits))
        reader = reader.option("lowerBound", str(low)).option("upperBound", str(high))
    return reader.load()


def scan_database(spark: SparkSession, url: str, spec: TableSpec, splits: int = 15, **options: str) -> DataFrame:
    """A staging table over JDBC in ``splits`` parallel ranges between the least and the greatest value of
    its split column, which the database itself looks up: only this one row is fetched beforehand.

    A table without any value in that column is refused, as it would be read whole by one task."""
    bounds = f"SELECT min({spec.split_column}) AS low_bound, max({spec.split_column}) AS up_bound FROM {spec.name}"
    low, high = spark.read.format("jdbc").option("url", url).option("query", bounds).options(**options).load().first()
    if low is None or high is None:
        raise EmptySourceError(f"table {spec.name} has no non-NULL value in split column {spec.split_column}; refusing to read it")
    return read_database(spark, url, spec, low, high, splits, **options)


def append_to_database(rows: DataFrame, url: str, spec: TableSpec, batch_rows: int = 10_000, **options: str) -> None:
    """Insert rows into a staging table over JDBC; rows already there are never changed.

    A retried task may insert its rows again, as the staging tables have no key to tell."""
    writer = rows.select(*[name for name in spec.column_names if name in rows.columns]).write.format("jdbc")
    writer.option("url", url).option("dbtable", spec.name).option("batchsize", str(batch_rows)).options(
        **options).mode("append").save()


def read_bus(spark: SparkSession, servers: str, topics: list[str], max_messages: int | None = None,
             **options: str) -> DataFrame:
    """Kafka topics as a stream of bus messages, at most ``max_messages`` a micro-batch."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "subscribe", ",".join(topics)).option("startingOffsets", "earliest").options(**options)
    if max_messages is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_messages))
    return bus_messages(reader.load())


def bus_messages(records: DataFrame) -> DataFrame:
    """Kafka records with the columns of landed bus messages."""
    return records.select(
        "topic",
        F.col("partition").alias("bus_partition"),
        F.col("offset").alias("bus_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("publish_ts"),
    )


def publish_to_bus(messages: DataFrame, servers: str, **options: str) -> None:
    """Send messages (topic, msg_key, msg_value) to Kafka; equal keys keep to one partition."""
    records = messages.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).options(**options).save()
