"""Parsing landed text: CSV backup lines of the period table and JSON bus messages.

Both are parsed with Spark SQL string and JSON functions, row by row inside generated
code, so the work is spread over the tasks that read the lines.

Backup dialect: comma-separated fields in header order, ``"..."`` quotes a field (a
doubled quote inside is a literal quote, ``""`` alone is the empty string), ``\\N`` is
NULL, ISO dates, a trailing carriage return is ignored. Text is not trimmed.

Every line gets one verdict. Rules run in order and the first failure is the reason:

* ``field_count``: the line does not split into exactly five fields;
* ``not_null``: Social_Security_Number or Start_Date is NULL or empty;
* ``type``: a non-NULL field does not convert (digits for the insurance number, ISO
  date, decimal, int); an empty unquoted End_Date means NULL;
* ``range``: the value does not fit decimal(10,0), decimal(9,1) or int; an amount with more
  decimals than its type holds does not fit either, in lines and in bus messages alike.

Accepted lines have reason NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.layers import list_folders

# Column line that opens every backup of the period table, in field order.
SNAPSHOT_HEADER = "Social_Security_Number,Start_Date,End_Date,Salary_Amount,message_num"
SNAPSHOT_FIELDS = ("Social_Security_Number", "Start_Date", "End_Date", "Salary_Amount", "message_num")

# Staging types of the period table's five source columns.
PERIOD_TYPES = {
    "Social_Security_Number": "decimal(10,0)",
    "Start_Date": "date",
    "End_Date": "date",
    "Salary_Amount": "decimal(9,1)",
    "message_num": "int",
}

# A comma outside double quotes: followed by an even number of quotes up to the end.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NULL_TOKEN = r"\N"
DIGITS = r"^[0-9]+$"
SIGNED_INT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _unquote(raw: Column) -> tuple[Column, Column]:
    """(value, is_empty_unquoted) of a raw field."""
    quoted = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    inner = F.regexp_replace(F.regexp_extract(raw, r'^"(.*)"$', 1), '""', '"')
    value = F.when(quoted, inner).when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(raw)
    return value, (raw == F.lit(""))


def _date_ok(v: Column) -> Column:
    return v.rlike(ISO_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


def exact_decimal(text: Column, to: str) -> Column:
    """The text's number in the decimal type ``to``; NULL when it is too large or has more
    decimals than the type holds, as no amount is rounded on its way into staging."""
    scale = int(to.rstrip(")").split(",")[1])
    return F.when(text.rlike(rf"^[^.]*(\.[0-9]{{0,{scale}}}0*)?$"), text.try_cast(to))


def parse_period_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add to each line its five typed fields, ``reason`` and ``accepted``.

    Header lines are dropped. Typed fields are filled only on accepted lines."""
    text = strip_cr(F.col(line_col))
    df = lines.withColumn("_text", text).where(
        F.col("_text").isNull() | (F.col("_text") != F.lit(SNAPSHOT_HEADER))
    )
    df = df.withColumn("_f", F.split(F.col("_text"), FIELD_SEPARATOR, -1))
    split_fields = [F.size("_f").alias("_n")]
    for i in range(len(SNAPSHOT_FIELDS)):
        v, e = _unquote(F.get(F.col("_f"), i))
        split_fields += [v.alias(f"_v{i}"), e.alias(f"_e{i}")]
    # The split fields come out of a one-row inline. Filters on the verdict (rows versus
    # quarantine) then stop above it instead of being pushed into the split and unquote
    # expressions, which would repeat that work once per reference in every filter.
    keep = [c for c in df.columns if c != "_f"]
    df = df.select(*keep, F.inline(F.array(F.struct(*split_fields))))
    ssn, start, end, amount, num = (F.col(f"_v{i}") for i in range(5))
    e_end = F.col("_e2")
    end_value = F.when(e_end, F.lit(None).cast("string")).otherwise(end)

    field_count_bad = F.col("_text").isNull() | (F.col("_n") != 5)
    not_null_bad = ssn.isNull() | start.isNull() | (ssn == "") | (start == "")
    type_bad = (
        ~ssn.rlike(DIGITS)
        | ~_date_ok(start)
        | (end_value.isNotNull() & ~_date_ok(end_value))
        | (amount.isNotNull() & ~amount.rlike(DECIMAL_TEXT))
        | (num.isNotNull() & ~num.rlike(SIGNED_INT))
    )
    range_bad = (
        ssn.try_cast("decimal(10,0)").isNull()
        | (amount.isNotNull() & exact_decimal(amount, "decimal(9,1)").isNull())
        | (num.isNotNull() & num.try_cast("int").isNull())
    )
    reason = (
        F.when(field_count_bad, F.lit("field_count"))
        .when(not_null_bad, F.lit("not_null"))
        .when(type_bad, F.lit("type"))
        .when(range_bad, F.lit("range"))
    )
    df = df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    typed = {
        "Social_Security_Number": F.when(ok, ssn.try_cast("decimal(10,0)")),
        "Start_Date": F.when(ok, F.try_to_date(start, "yyyy-MM-dd")),
        "End_Date": F.when(ok, F.try_to_date(end_value, "yyyy-MM-dd")),
        "Salary_Amount": F.when(ok, amount.try_cast("decimal(9,1)")),
        "message_num": F.when(ok, num.try_cast("int")),
    }
    return df.withColumns(typed).drop("_text", "_n", *[f"_v{i}" for i in range(5)], *[f"_e{i}" for i in range(5)])


def enforce_constraints(snapshot_lines: DataFrame) -> DataFrame:
    """One verdict per non-header backup line: snapshot_name, line_no, accepted, reason."""
    return parse_period_lines(snapshot_lines).select("snapshot_name", "line_no", "accepted", "reason")


def text_feed_scan(snapshot_lines: DataFrame) -> DataFrame:
    """Every non-header line of every backup as typed fields with a validity flag."""
    return parse_period_lines(snapshot_lines).select(
        "snapshot_name", "line_no", *SNAPSHOT_FIELDS, F.col("accepted").alias("is_valid")
    )


def newest_snapshot_lines(snapshot_lines: DataFrame, before: str | None = None) -> DataFrame:
    """Lines of the newest backup (greatest name), optionally among names below ``before``.

    The newest name is a one-row aggregate joined back, so no line leaves its task."""
    names = snapshot_lines
    if before is not None:
        names = names.where(F.col("snapshot_name") < F.lit(before))
    newest = names.agg(F.max("snapshot_name").alias("snapshot_name"))
    return snapshot_lines.join(F.broadcast(newest), "snapshot_name", "left_semi")


def csv_snapshot_scan(snapshot_lines: DataFrame, before: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the newest backup: typed valid lines, and rejected lines with
    snapshot_name, line_no, line and reason."""
    parsed = parse_period_lines(newest_snapshot_lines(snapshot_lines, before))
    rows = parsed.where("accepted").select(*SNAPSHOT_FIELDS)
    quarantine = parsed.where(~F.col("accepted")).select("snapshot_name", "line_no", "line", "reason")
    return rows, quarantine


def constraint_violation_summary(snapshot_lines: DataFrame) -> DataFrame:
    """Lines per snapshot and verdict ('accepted' or the rejection reason)."""
    verdicts = enforce_constraints(snapshot_lines)
    return verdicts.groupBy("snapshot_name", F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )


# --- bus messages -------------------------------------------------------------------

# Fields a bus message may carry, with the type each decodes to.
MESSAGE_FIELDS = {
    "Social_Security_Number": "decimal(10,0)",
    "Start_Date": "date",
    "End_Date": "date",
    "Salary_Year": "decimal(4,0)",
    "Salary_Amount": "decimal(9,1)",
    "message_num": "int",
    "event_time": "timestamp_ntz",
}
TOPIC_PREFIX = "ssc."


def _json_text_schema(fields) -> str:
    return ", ".join(f"`{f}` string" for f in fields)


def _convert(text: Column, to: str) -> tuple[Column, Column]:
    """(value, converts) of a JSON scalar's text; ``converts`` is true for NULL text."""
    if to == "date":
        return F.try_to_date(text, "yyyy-MM-dd"), text.isNull() | _date_ok(text)
    if to == "timestamp_ntz":
        v = text.try_cast("timestamp_ntz")
        return v, text.isNull() | v.isNotNull()
    if to == "int" or to.startswith("decimal") and to.endswith(",0)"):
        v = F.when(text.rlike(SIGNED_INT), text.try_cast(to))
        return v, text.isNull() | v.isNotNull()
    v = F.when(text.rlike(DECIMAL_TEXT), exact_decimal(text, to))
    return v, text.isNull() | v.isNotNull()


def object_keys(text: str) -> Column:
    """Keys of a text that is one JSON object and nothing else; NULL for any other text."""
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.rtrim(text).endswith("}")
    return F.when(alone, F.json_object_keys(text))


def decode_messages(messages: DataFrame, fields: dict[str, str] | None = None,
                    required: set[str] | None = None) -> DataFrame:
    """Add the typed message fields, ``_keys`` (the object's keys, NULL when the value is not
    a JSON object) and ``is_valid`` (an object whose present fields all convert, or only those
    in ``required`` where that is given; another field that does not convert is NULL).

    Fields are read as text first, so a number keeps its exact digits and a value that
    does not convert is told apart from an absent one."""
    fields = fields or MESSAGE_FIELDS
    # The one-row inlines keep filters on the fields above the parsing and converting. Pushed below
    # them, they would repeat that work for every field that they refer to.
    parsed = messages.select("*", F.inline(F.array(F.struct(
        object_keys("msg_value").alias("_keys"),
        F.from_json("msg_value", _json_text_schema(fields)).alias("_j")))))
    converted, valid = [], F.col("_keys").isNotNull()
    for i, (name, to) in enumerate(fields.items()):
        v, ok = _convert(F.col(f"_j.{name}"), to)
        converted += [v.alias(f"_v{i}"), ok.alias(f"_ok{i}")]
        if required is None or name in required:
            valid = valid & F.col(f"_ok{i}")
    out = parsed.select(*messages.columns, "_keys", F.inline(F.array(F.struct(*converted)))).withColumn(
        "is_valid", F.coalesce(valid, F.lit(False)))
    return out.withColumns({n: F.when(F.col("is_valid"), F.col(f"_v{i}")) for i, n in enumerate(fields)}).drop(
        *[f"_{part}{i}" for i in range(len(fields)) for part in ("v", "ok")])


def bus_consume(feed: DataFrame) -> DataFrame:
    """Every bus message decoded into typed fields, with its position and a validity flag."""
    decoded = decode_messages(feed)
    return decoded.select(
        "topic", "bus_partition", "bus_offset", "publish_ts", *MESSAGE_FIELDS.keys(), "is_valid"
    )


def has_key(name: str) -> Column:
    return F.array_contains(F.col("_keys"), name)


def period_rows(feed: DataFrame, topic: str = "ssc.insured_transaction") -> DataFrame:
    """Messages of the period topic decoded with a rejection ``reason`` (NULL when the
    message is a valid period row): 'not_object', 'not_null', 'type'."""
    fields = {f: PERIOD_TYPES[f] for f in SNAPSHOT_FIELDS}
    decoded = decode_messages(feed.where(F.col("topic") == F.lit(topic)), fields)
    reason = (
        F.when(F.col("_keys").isNull(), F.lit("not_object"))
        .when(~F.col("is_valid"), F.lit("type"))
        .when(F.col("Social_Security_Number").isNull() | F.col("Start_Date").isNull(), F.lit("not_null"))
    )
    return decoded.withColumn("reason", reason)


def conform_period_rows(decoded: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Valid decoded period messages in the staging schema: an absent message_num takes its
    default 0, an explicit null stays NULL; Load_Date is ``load_date`` (NULL if absent)."""
    stamp = load_date if load_date is not None else F.lit(None).cast("timestamp_ntz")
    return decoded.select(
        "Social_Security_Number",
        "Start_Date",
        "End_Date",
        "Salary_Amount",
        stamp.alias("Load_Date"),
        F.when(has_key("message_num"), F.col("message_num")).otherwise(F.lit(0)).cast("int").alias("message_num"),
    )


def conform_schema(feed: DataFrame) -> DataFrame:
    """Period messages forced into the staging schema; a present value that does not convert
    fails the job (enforce the constraints first to route such messages aside)."""
    decoded = decode_messages(
        feed.where(F.col("topic") == F.lit("ssc.insured_transaction")),
        {f: PERIOD_TYPES[f] for f in SNAPSHOT_FIELDS},
    ).where(F.col("_keys").isNotNull())
    failure = F.raise_error(F.concat(F.lit("message does not fit the staging schema: "), F.col("msg_value")))
    checked = decoded.withColumn(
        "Social_Security_Number",
        F.when(~F.col("is_valid"), failure).otherwise(F.col("Social_Security_Number")),
    )
    return conform_period_rows(checked)


def yearly_messages(feed: DataFrame, topic: str = "ssc.insured_yearly_salary") -> DataFrame:
    """Yearly salary messages decoded, ``fits`` telling those with an insurance number and a year that
    fit; the amount is decimal(9,1), or NULL where it is absent or unreadable."""
    fields = {
        "Social_Security_Number": "decimal(10,0)",
        "Salary_Year": "decimal(4,0)",
        "Salary_Amount": "decimal(9,1)",
    }
    decoded = decode_messages(feed.where(F.col("topic") == F.lit(topic)), fields, {"Social_Security_Number", "Salary_Year"})
    return decoded.withColumn(
        "fits", F.col("is_valid") & F.col("Social_Security_Number").isNotNull() & F.col("Salary_Year").isNotNull()
    )


def yearly_rows(feed: DataFrame, topic: str = "ssc.insured_yearly_salary") -> DataFrame:
    """The yearly salary messages that fit; see ``yearly_messages``."""
    return yearly_messages(feed, topic).where("fits").drop("fits")


# Staging tables fed from the bus, each by the topic 'ssc.<table>'.
BUS_TABLES = ("insured_transaction", "insured_yearly_salary")


def route_by_table(feed: DataFrame, tables: tuple[str, ...] = BUS_TABLES) -> DataFrame:
    """Every message, tagged in ``table_name`` with its target staging table (the topic after the
    'ssc.' prefix); NULL, the quarantine, for a topic of no known table or a value that is no
    JSON object."""
    target = F.when(F.col("topic").startswith(TOPIC_PREFIX), F.substring_index("topic", TOPIC_PREFIX, -1))
    return feed.withColumn("table_name", F.when(target.isin(*tables) & object_keys("msg_value").isNotNull(), target))


def publish_messages(df: DataFrame, topic: str, key: str) -> DataFrame:
    """One keyed JSON message per row: topic, msg_key (the key as plain text) and msg_value
    (the row's columns by name; timestamps as ISO local time)."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp_ntz", "timestamp"):
            cols.append(F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("msg_key"),
        F.to_json(F.struct(*cols)).alias("msg_value"),
    )


class AppendOnlyTable:
    """An insert-only staging table: the rows already there plus appended batch folders.

    Existing files are never rewritten; each append is a new folder under ``appends``, and
    a read is the union of the base table and every complete append."""

    def __init__(self, spark, base: str, appends: str):
        self.spark = spark
        self.base = base
        self.appends = appends.rstrip("/")

    def append(self, rows: DataFrame) -> str:
        import uuid

        base_cols = self.spark.read.parquet(self.base).columns
        path = f"{self.appends}/batch-{uuid.uuid4().hex[:12]}"
        rows.select(*base_cols).write.mode("errorifexists").parquet(path)
        return path

    def read(self) -> DataFrame:
        base = self.spark.read.parquet(self.base)
        batches = [f"{self.appends}/{name}" for name in list_folders(self.spark, self.appends) if name.startswith("batch-")]
        if not batches:
            return base
        return base.unionByName(self.spark.read.schema(base.schema).parquet(*batches))


# --- reference SQL (DuckDB) over the landed tables -----------------------------------------

ROUTED_MESSAGES_SQL = """
SELECT substr(topic, 5) AS table_name, count(*) AS row_count FROM feed_messages
WHERE topic IN ('ssc.insured_transaction', 'ssc.insured_yearly_salary')
  AND CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END
GROUP BY 1
"""
