"""CSV backup lines and bus messages against plain-Python readings of the same rules.

The backup lines in the first test are made up for the test: quoted commas, escaped
quotes, NULL tokens, impossible dates, blank keys, wrong field counts, carriage returns.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

from civicflow.sources import landing

HEADER = "Social_Security_Number,Start_Date,End_Date,Salary_Amount,message_num"


def split_fields(text: str) -> list[tuple[str, bool]]:
    """Comma-separated fields of one line as (text, was_quoted)."""
    fields, cur, quoted, inside, i = [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if inside:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                inside = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            inside = quoted = True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append(("".join(cur), quoted))
    return fields


def _date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def verdict(line):
    """(reason, typed fields) of one line under the backup dialect; None for a header."""
    if line is None:
        return "field_count", None
    text = line[:-1] if line.endswith("\r") else line
    if text == HEADER:
        return None
    fields = split_fields(text)
    if len(fields) != 5:
        return "field_count", None
    vals, empty = [], []
    for raw, quoted in fields:
        vals.append(None if (raw == r"\N" and not quoted) else raw)
        empty.append(raw == "" and not quoted)
    ssn, start, end, amount, num = vals
    if empty[2]:
        end = None
    if ssn is None or start is None or ssn == "" or start == "":
        return "not_null", None
    if (not re.fullmatch(r"[0-9]+", ssn) or not _date(start) or (end is not None and not _date(end))
            or (amount is not None and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", amount))
            or (num is not None and not re.fullmatch(r"[+-]?[0-9]+", num))):
        return "type", None
    amt = None
    if amount is not None:
        amt = decimal.Decimal(amount)
    if (len(ssn.lstrip("0")) > 10 or (amt is not None and amt * 10 % 1 != 0) or (amt is not None and abs(amt) >= decimal.Decimal("100000000"))
            or (num is not None and not -2**31 <= int(num) < 2**31)):
        return "range", None
    return "accepted", (
        decimal.Decimal(ssn), dt.date.fromisoformat(start), dt.date.fromisoformat(end) if end else None,
        amt, int(num) if num is not None else None,
    )


MADE_UP_LINES = [
    HEADER, HEADER + "\r",
    "123,2026-01-01,\\N,100.5,7", "123,2026-01-01,,100.5,7\r", '"0123","2026-01-01","2026-02-01","1,5",8',
    '123,2026-02-30,\\N,1,1', ",2026-01-01,\\N,1,1", "\\N,2026-01-01,\\N,1,1", "123,2026-01-01,\\N,1",
    "123,2026-01-01,\\N,1,1,9", "123,2026-01-01,\\N,,1", "123,2026-01-01,\\N,1.25,1", "12345678901,2026-01-01,\\N,1,1",
    "123,2026-01-01,\\N,1,99999999999", "123,2026-01-01,\\N,123456789.0,1", '123,2026-01-01,\\N,"",1',
    '"12""3",2026-01-01,\\N,1,1', "123,2026-01-0", "", None, "abc,2026-01-01,\\N,1,1", "123,2026-01-01,\\N,\\N,\\N",
]


def _lines_frame(spark, lines, name="insured_transaction_20260101_000000"):
    return spark.createDataFrame([(name, i, l) for i, l in enumerate(lines)], "snapshot_name string, line_no bigint, line string")


def _check(spark, lines_df):
    rows = lines_df.collect()
    want = {}
    for r in rows:
        v = verdict(r.line)
        if v is not None:
            want[(r.snapshot_name, r.line_no)] = v
    got = {(r.snapshot_name, r.line_no): r for r in landing.parse_period_lines(lines_df).collect()}
    assert set(got) == set(want)
    for k, (reason, typed) in want.items():
        g = got[k]
        assert (g.reason or "accepted") == reason, (k, g.line, g.reason, reason)
        if typed is not None:
            assert (g.Social_Security_Number, g.Start_Date, g.End_Date, g.Salary_Amount, g.message_num) == typed


def test_made_up_lines(spark):
    _check(spark, _lines_frame(spark, MADE_UP_LINES))


def test_every_backup_line(spark, sf01):
    _check(spark, spark.read.parquet(f"{sf01}/snapshot_lines.parquet"))


def test_csv_snapshot_scan_reads_only_the_newest_backup(spark):
    lines = _lines_frame(spark, [HEADER, "1,2026-01-01,\\N,1,1", "bad"], "insured_transaction_20260101_000000").unionByName(
        _lines_frame(spark, [HEADER, "2,2026-01-02,\\N,2,2", "bad"], "insured_transaction_20260301_000000"))
    rows, quarantine = landing.csv_snapshot_scan(lines)
    assert [r.message_num for r in rows.collect()] == [2]
    assert [(r.snapshot_name, r.reason) for r in quarantine.collect()] == [("insured_transaction_20260301_000000", "field_count")]


def test_bus_consume_against_json_module(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/feed_messages.parquet")
    got = {(r.topic, r.bus_partition, r.bus_offset, r.publish_ts): r for r in landing.bus_consume(feed).collect()}
    for m in feed.collect():
        g = got[(m.topic, m.bus_partition, m.bus_offset, m.publish_ts)]
        try:
            obj = json.loads(m.msg_value) if m.msg_value else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert g.is_valid is False and g.Social_Security_Number is None
        elif g.is_valid:
            if obj.get("Social_Security_Number") is not None:
                assert g.Social_Security_Number == decimal.Decimal(str(obj["Social_Security_Number"]))
            if obj.get("message_num") is not None:
                assert g.message_num == int(obj["message_num"])


def test_bus_publish_round_trips_as_json(spark, sf001):
    yearly = spark.read.parquet(f"{sf001}/insured_yearly_salary.parquet")
    msgs = landing.publish_messages(yearly, "ssc.insured_yearly_salary", "Social_Security_Number").collect()
    assert len(msgs) == yearly.count()
    src = sorted(((str(int(r.Social_Security_Number)), int(r.Salary_Year)) for r in yearly.collect()))
    back = sorted((m.msg_key, int(json.loads(m.msg_value)["Salary_Year"])) for m in msgs)
    assert back == src
    assert all(m.topic == "ssc.insured_yearly_salary" for m in msgs)
