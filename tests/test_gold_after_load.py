"""What readers see after a daily load, and what bus messages count as."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from civicflow.operators import layers
from civicflow.plans import jobs
from civicflow.sources import landing

RUN = dt.datetime(2026, 4, 1, 6, 0)
YEARLY, OTHER = "ssc.insured_yearly_salary", "ssc.no_such_table"


def messages(spark, *pairs):
    """Bus messages made up for the test: (topic, value)."""
    return spark.createDataFrame(
        [(topic, 0, i, "1", value, None) for i, (topic, value) in enumerate(pairs)],
        "topic string, bus_partition int, bus_offset long, msg_key string, msg_value string, publish_ts timestamp_ntz")


def test_gold_is_not_read_from_a_bronze_run(spark, scratch):
    raw, curated = spark.range(5), spark.range(2)
    layers.bronze_write(raw, scratch, "ssc", "salaries", RUN)
    layers.gold_publish(curated, scratch, "ssc", "salaries", RUN)
    assert layers.gold_read(spark, scratch, "ssc", "salaries").count() == 2
    layers.gold_publish(spark.range(3), scratch, "ssc", "salaries", RUN + dt.timedelta(hours=1))
    assert layers.gold_read(spark, scratch, "ssc", "salaries").count() == 3


def test_text_after_the_object_makes_a_message_invalid(spark):
    good = json.dumps({"Social_Security_Number": 1, "Salary_Year": 2020})
    feed = messages(spark, (YEARLY, good), (YEARLY, good + " x"), (YEARLY, good + good), (YEARLY, "[1]"), (YEARLY, None), (YEARLY, good + " "))
    valid = [r.is_valid for r in landing.bus_consume(feed).orderBy("bus_offset").collect()]
    assert valid == [True, False, False, False, False, True]


def test_unreadable_amount_is_null_and_the_message_stays(spark):
    feed = messages(spark, (YEARLY, '{"Social_Security_Number":1,"Salary_Year":2020,"Salary_Amount":"junk"}'),
                    (YEARLY, '{"Social_Security_Number":"x","Salary_Year":2020,"Salary_Amount":1}'))
    rows = landing.yearly_rows(feed).collect()
    assert [(int(r.Social_Security_Number), r.Salary_Amount) for r in rows] == [(1, None)]


def test_no_message_is_lost_in_routing(spark):
    feed = messages(spark, (YEARLY, "{}"), (OTHER, "{}"), (OTHER, "{broken"), (YEARLY, "{broken"))
    tables = [r.table_name for r in landing.route_by_table(feed).orderBy("bus_offset").collect()]
    assert tables == ["insured_yearly_salary", None, None, None]


def test_append_only_read_raises_when_a_batch_is_damaged(spark, scratch, tmp_path):
    spark.range(2).write.parquet(f"{scratch}/base")
    table = landing.AppendOnlyTable(spark, f"{scratch}/base", f"{scratch}/more")
    assert table.read().count() == 2
    table.append(spark.range(3))
    assert table.read().count() == 5
    damaged = tmp_path / "more" / "batch-damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="parquet|Parquet"):
        table.read().agg(F.sum("id")).collect()


def test_only_a_missing_source_is_an_outage(spark, scratch):
    assert jobs.source_probe(spark, scratch) is False
    spark.range(1).write.parquet(f"{scratch}/insured_transaction.parquet")
    with pytest.raises(AnalysisException):  # a table without its columns is an error, not an outage
        jobs.source_probe(spark, scratch)
