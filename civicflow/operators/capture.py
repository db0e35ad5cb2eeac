"""Change capture of the period table: cursor polls, marks, fallback and landing.

The source table carries a rising ``message_num``. A poll reads the rows above the last
mark and at or below a high bound fixed when the poll starts, so a poll is a pushed-down
range filter over one scan. The mark advances only after the poll's rows are stored.
When the source is unreachable the newest CSV backup serves the same rows under the same
schema. Captured batches land as self-describing Parquet folders that appear under
their final name only once complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators import layers
from civicflow.sources.landing import SNAPSHOT_FIELDS, csv_snapshot_scan

CURSOR = "message_num"
SOURCE_COLUMNS = list(SNAPSHOT_FIELDS)


def poll_high(source: DataFrame, cursor: str = CURSOR):
    """The greatest cursor value in the source when a poll starts (one global aggregate)."""
    return source.agg(F.max(cursor).alias("high")).first()["high"]


def incremental_capture(source: DataFrame, last_seen: int | None = None, high: int | None = None) -> DataFrame:
    """Rows with ``last_seen < message_num <= high``, the five source columns.

    ``high`` defaults to the source's greatest number at call time; without ``last_seen``
    there is no lower bound. NULL numbers never pass the range test."""
    if high is None:
        high = poll_high(source)
    cond = F.col(CURSOR) <= F.lit(high) if high is not None else F.lit(False)
    if last_seen is not None:
        cond = cond & (F.col(CURSOR) > F.lit(last_seen))
    return source.where(cond).select(*SOURCE_COLUMNS)


def high_water_mark(rows: DataFrame, table_name: str, old_mark: int | None = None) -> DataFrame:
    """One row (table_name, mark): the greater of ``old_mark`` and the rows' largest number."""
    seen = F.max(CURSOR).cast("int")
    mark = F.greatest(F.lit(old_mark).cast("int"), seen) if old_mark is not None else seen
    return rows.agg(mark.alias("mark")).select(F.lit(table_name).alias("table_name"), "mark")


def snapshot_rows(snapshot_lines: DataFrame, before: str | None = None) -> DataFrame:
    """Valid typed rows of the newest backup (optionally the newest named before ``before``)."""
    rows, _ = csv_snapshot_scan(snapshot_lines, before)
    return rows


def source_failover(
    probe_ok: bool,
    live_source: DataFrame,
    snapshot_lines: DataFrame,
    last_seen: int | None = None,
) -> DataFrame:
    """Live capture when the probe answered, else the newest backup's rows past the mark.

    The result names the source used in column ``source``. A parse or cast error inside
    the chosen source fails the job; it never switches to the other source."""
    if probe_ok:
        rows = incremental_capture(live_source, last_seen)
        return rows.withColumn("source", F.lit("live"))
    rows = snapshot_rows(snapshot_lines)
    if last_seen is not None:
        rows = rows.where(F.col(CURSOR) > F.lit(last_seen))
    else:
        rows = rows.where(F.col(CURSOR).isNotNull())
    return rows.select(*SOURCE_COLUMNS).withColumn("source", F.lit("snapshot"))


def union_feeds(live: DataFrame, fallback: DataFrame) -> DataFrame:
    """Bag union of live rows and fallback rows, by column name, tagged with ``origin``."""
    a = live.select(*SOURCE_COLUMNS).withColumn("origin", F.lit("live"))
    b = fallback.select(*SOURCE_COLUMNS).withColumn("origin", F.lit("snapshot"))
    return a.unionByName(b)


def stamp_load_date(df: DataFrame, clock: dt.datetime | None = None, column: str = "Load_Date") -> DataFrame:
    """Set ``column`` to the ingest time truncated to the second, as a zone-less timestamp.

    ``clock`` fixes the time; by default the session's local time at query start, one
    value for every row of the batch. The column keeps its place when present."""
    if clock is None:
        stamp: Column = F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    else:
        text = clock.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
        stamp = F.to_timestamp_ntz(F.lit(text))
    return df.withColumn(column, stamp)


def since_last_success(df: DataFrame, last_success: dt.datetime) -> DataFrame:
    """Rows stamped strictly after the last successful run; NULL stamps are excluded."""
    mark = F.to_timestamp_ntz(F.lit(last_success.strftime("%Y-%m-%d %H:%M:%S")))
    return df.where(F.col("Load_Date") > mark)


def cursor_gap_audit(transactions: DataFrame) -> DataFrame:
    """Rows a cursor would miss: some row with a greater number was stamped strictly earlier.

    ``max_before`` is the greatest number among rows stamped strictly before a row. It is a
    running maximum over distinct stamps, computed in two levels so no task sees more than
    one day: per-stamp maxima are ranked inside their day, and each day starts from the
    running maximum of all earlier days (a table of at most one row per day)."""
    rows = transactions.where(F.col(CURSOR).isNotNull() & F.col("Load_Date").isNotNull())
    per_stamp = rows.groupBy("Load_Date").agg(F.max(CURSOR).alias("_m")).withColumn(
        "_day", F.to_date("Load_Date")
    )
    per_day = per_stamp.groupBy("_day").agg(F.max("_m").alias("_dm"))
    days_before = per_day.withColumn(
        "_carry",
        F.max("_dm").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_day", "_carry")
    inside = Window.partitionBy("_day").orderBy("Load_Date").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        per_stamp.withColumn("_in", F.max("_m").over(inside))
        .join(days_before, "_day")
        .select("Load_Date", F.greatest("_in", "_carry").cast("int").alias("max_before"))
    )
    return (
        rows.join(before, "Load_Date")
        .where(F.col("max_before") > F.col(CURSOR))
        .select(CURSOR, "Load_Date", "Social_Security_Number", "max_before")
    )


#: numbers are ordered within blocks of so many; an int has 2^15 such blocks
NUMBER_BLOCK = 1 << 16


def late_capture_latency(transactions: DataFrame, table_name: str = "insured_transaction") -> DataFrame:
    """Per day of Load_Date: records, those captured late, and their average and greatest delay in seconds.

    A row is due when the first row with a greater number has been stamped, and late if its own stamp
    comes after that. The earliest stamp behind a number is a running minimum from the end. It is computed
    in two levels, inside blocks of numbers and over the blocks' minima, so no task orders all rows."""
    rows = transactions.where(F.col(CURSOR).isNotNull() & F.col("Load_Date").isNotNull())
    counted = rows.groupBy(CURSOR, "Load_Date").agg(F.count(F.lit(1)).alias("_rows"))
    per_number = counted.groupBy(CURSOR).agg(F.min("Load_Date").alias("_first")).withColumn(
        "_block", F.floor(F.col(CURSOR) / NUMBER_BLOCK))
    per_block = per_number.groupBy("_block").agg(F.min("_first").alias("_first"))
    ahead = Window.unboundedPreceding, -1
    later_blocks = per_block.select("_block", F.min("_first").over(
        Window.orderBy(F.desc("_block")).rowsBetween(*ahead)).alias("_carry"))
    inside = Window.partitionBy("_block").orderBy(F.desc(CURSOR)).rowsBetween(*ahead)
    due = per_number.withColumn("_in", F.min("_first").over(inside)).join(later_blocks, "_block").select(
        CURSOR, F.least("_in", "_carry").alias("_due"))
    delay = F.when(F.col("_due") < F.col("Load_Date"), F.timestamp_diff("MICROSECOND", "_due", "Load_Date") / 1e6)
    timed = counted.join(due, CURSOR).withColumn("_delay", delay)
    late = F.sum(F.when(F.col("_delay").isNotNull(), F.col("_rows")))
    return timed.groupBy(F.to_date("Load_Date").alias("day")).agg(
        F.sum("_rows").alias("records"), F.coalesce(late, F.lit(0)).alias("late_records"),
        (F.sum(F.col("_delay") * F.col("_rows")) / late).alias("avg_delay"), F.max("_delay").alias("max_delay"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def reconcile_with_backup(transactions: DataFrame, snapshot_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(differences, lost rows) between staging and the newest backup of the period table.

    Two sides agree on a number when they hold the same distinct periods for it. Otherwise it gets one row:
    'lost' (the backup alone has it), 'not_in_backup' (staging alone, stamped before the backup was taken) or
    'differs', with the rows on each side. Both sides are summed up per period and then per number; rows
    without a number are left out. Lost rows come in the source's columns, as the backup has them."""
    backup = snapshot_rows(snapshot_lines).where(F.col(CURSOR).isNotNull())
    newest = snapshot_lines.agg(F.max("snapshot_name").alias("name")).first()["name"]
    taken = F.try_to_timestamp(F.lit("_".join((newest or "").split("_")[-2:])), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")
    staged = transactions.where(F.col(CURSOR).isNotNull())
    both = staged.select(*SOURCE_COLUMNS, F.lit(1).alias("_staged"), (F.col("Load_Date") < taken).alias("_before")).unionByName(
        backup.select(*SOURCE_COLUMNS, F.lit(0).alias("_staged"), F.lit(None).cast("boolean").alias("_before")))
    periods = both.groupBy(*SOURCE_COLUMNS).agg(
        F.sum("_staged").alias("_s"), F.sum(1 - F.col("_staged")).alias("_b"), F.max("_before").alias("_before"))
    numbers = periods.groupBy(CURSOR).agg(
        F.sum("_s").alias("staging_rows"), F.sum("_b").alias("backup_rows"), F.max("_before").alias("_before"),
        F.min((F.col("_s") > 0) & (F.col("_b") > 0)).alias("_agree"))
    status = (
        F.when(F.col("staging_rows") == 0, F.lit("lost"))
        .when(F.col("backup_rows") > 0, F.lit("differs"))
        .when(F.col("_before"), F.lit("not_in_backup"))
    )
    differences = numbers.where(~F.col("_agree")).select(CURSOR, status.alias("status"), "staging_rows", "backup_rows").where(
        F.col("status").isNotNull())
    numbers_staged = staged.select(CURSOR).distinct()
    return differences, backup.join(numbers_staged, CURSOR, "left_anti").select(*SOURCE_COLUMNS)


# --- capture store: staging appends with a persisted mark -----------------------------

MARK_SCHEMA = "poll bigint, table_name string, mark int, origin string"


class CaptureStore:
    """Staging table fed by polls, with its cursor mark kept beside it.

    Layout under ``folder``: ``staging/poll=N`` holds the stamped rows of poll N;
    ``marks/N`` holds the mark after poll N, written only once the rows are stored.
    The current mark is the one of the highest complete poll, or ``start`` before the first."""

    def __init__(self, spark: SparkSession, folder: str, table: str = "insured_transaction", start: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table = table
        self.start = start

    def _polls(self) -> list[int]:
        names = layers.list_folders(self.spark, f"{self.folder}/marks")
        return sorted(
            int(n)
            for n in names
            if n.isdigit() and layers.path_exists(self.spark, f"{self.folder}/marks/{n}/_SUCCESS")
        )

    def mark(self) -> int | None:
        polls = self._polls()
        if not polls:
            return self.start
        row = self.spark.read.parquet(f"{self.folder}/marks/{polls[-1]}").first()
        return row["mark"]

    def append(self, rows: DataFrame, origin: str, clock: dt.datetime | None = None) -> int:
        """Stamp and append one poll's rows, then advance the mark; returns rows stored.

        An empty poll stores nothing and leaves the mark unchanged."""
        polls = self._polls()
        poll = polls[-1] + 1 if polls else 1
        old = self.mark()
        stamped = stamp_load_date(rows.select(*SOURCE_COLUMNS).withColumn("origin", F.lit(origin)), clock)
        path = f"{self.folder}/staging/poll={poll}"
        stored = layers.write_counted(stamped, path, "overwrite")
        if stored == 0:
            return 0
        written = self.spark.read.parquet(path)
        mark_row = high_water_mark(written, self.table, old).select(
            F.lit(poll).cast("bigint").alias("poll"), "table_name", "mark", F.lit(origin).alias("origin")
        )
        mark_row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/marks/{poll}")
        return stored

    def poll_live(self, source: DataFrame, high: int | None = None, clock: dt.datetime | None = None) -> int:
        return self.append(incremental_capture(source, self.mark(), high), "live", clock)

    def poll_snapshot(self, snapshot_lines: DataFrame, before: str | None = None, clock=None) -> int:
        rows = snapshot_rows(snapshot_lines, before)
        last = self.mark()
        rows = rows.where(F.col(CURSOR) > F.lit(last)) if last is not None else rows.where(F.col(CURSOR).isNotNull())
        return self.append(rows, "snapshot", clock)

    def staging(self) -> DataFrame:
        """Stored rows in staging order plus their origin (poll folders read as one table)."""
        return self.spark.read.parquet(f"{self.folder}/staging").select(
            *SOURCE_COLUMNS, "origin", "Load_Date"
        )


# --- record batch landing -------------------------------------------------------------


def batch_name(table: str, low, high) -> str:
    return f"{table}_{low}_{high}"


def land_batch(spark: SparkSession, rows: DataFrame, landing: str, name: str) -> int:
    """Write one batch as Parquet to a hidden folder, then rename it to ``batches/{name}``,
    so readers only ever see complete batches. Returns the rows landed."""
    landing = landing.rstrip("/")
    incoming = f"{landing}/_incoming/{name}-{uuid.uuid4().hex[:8]}"
    n = layers.write_counted(rows, incoming, "errorifexists")
    layers.rename(spark, incoming, f"{landing}/batches/{name}")
    return n


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Every complete batch of the landing folder with its ``batch_name`` (the folder name)."""
    df = spark.read.parquet(f"{landing.rstrip('/')}/batches/*")
    return df.withColumn("batch_name", F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1))


def quartile_marks(source: DataFrame, accuracy: int = 100000) -> list[int]:
    """Poll marks 0, then the 25th, 50th and 75th percentile of the non-NULL numbers.

    The percentiles come from one approximate-percentile aggregate (a mergeable sketch
    per task), so no task holds all numbers; marks only split the polls, any value works."""
    row = source.agg(
        F.percentile_approx(CURSOR, [0.25, 0.5, 0.75], accuracy).alias("q")
    ).first()
    qs = [int(v) for v in (row["q"] or [])]
    marks = [0]
    for q in qs:
        if q > marks[-1]:
            marks.append(q)
    return marks


def land_polls(spark: SparkSession, source: DataFrame, landing: str, table: str, marks: list[int]) -> DataFrame:
    """Capture ``source`` in polls between consecutive ``marks`` (the last poll runs to the
    source's greatest number), land each poll as a batch named after its range and read
    the landing folder back."""
    high_all = poll_high(source)
    bounds = list(marks) + [high_all]
    for low, high in zip(bounds, bounds[1:]):
        rows = incremental_capture(source, low, high)
        land_batch(spark, rows, landing, batch_name(table, low, high))
    return read_landing(spark, landing).select(*SOURCE_COLUMNS, "batch_name")


# --- reference SQL (DuckDB) over the staging tables ---------------------------------------

CURSOR_GAPS_SQL = """
WITH r AS (SELECT * FROM insured_transaction WHERE message_num IS NOT NULL AND Load_Date IS NOT NULL),
s AS (SELECT Load_Date, max(message_num) AS m FROM r GROUP BY 1),
b AS (SELECT Load_Date, max(m) OVER (ORDER BY Load_Date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM s)
SELECT r.message_num, r.Load_Date, r.Social_Security_Number, CAST(b.mb AS INTEGER) AS max_before
FROM r JOIN b USING (Load_Date) WHERE b.mb > r.message_num
"""

FIRST_POLL_SQL = """
SELECT Social_Security_Number, Start_Date, End_Date, Salary_Amount, message_num
FROM insured_transaction WHERE message_num <= (SELECT max(message_num) FROM insured_transaction)
"""

CURSOR_MARK_SQL = """
SELECT 'insured_transaction' AS table_name, CAST(max(message_num) AS INTEGER) AS mark FROM insured_transaction
"""

RERUN_ROWS_SQL = """
SELECT * FROM salaries WHERE Load_Date > TIMESTAMP '2026-02-01 00:00:00'
"""

CAPTURE_LATENCY_SQL = """
WITH r AS (SELECT * FROM insured_transaction WHERE message_num IS NOT NULL AND Load_Date IS NOT NULL),
n AS (SELECT message_num, min(Load_Date) AS m FROM r GROUP BY 1),
d AS (SELECT message_num, min(m) OVER (ORDER BY message_num DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS due
      FROM n),
l AS (SELECT r.Load_Date, CASE WHEN due < r.Load_Date THEN epoch(r.Load_Date) - epoch(due) END AS delay FROM r JOIN d USING (message_num))
SELECT 'insured_transaction' AS table_name, CAST(Load_Date AS DATE) AS day, count(*) AS records, count(delay) AS late_records,
       avg(delay) AS avg_delay, max(delay) AS max_delay
FROM l GROUP BY 2
"""
