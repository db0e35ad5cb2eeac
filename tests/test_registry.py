"""Current rows, merges, semi and anti joins, the collated dimension and key reports,
checked against plain-Python readings of the same rules on the odd tables."""

from __future__ import annotations

import collections
import unicodedata

from pyspark.sql import functions as F

from civicflow.functions.casts import strict_long
from civicflow.operators import quality, registry
from civicflow.plans import jobs, warehouse
from civicflow.tables import PERSONAL_INFO


def _key(text):
    return int(text.strip()) if text is not None else None


def _order(row):
    """The current-row order: Load_Date, status text, then the other columns; NULL lowest."""
    cols = registry.CURRENT_ORDER
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in cols)


def test_latest_per_key_matches_python(spark, odd):
    raw = spark.read.parquet(f"{odd}/personal_info.parquet").select(*PERSONAL_INFO.column_names).collect()
    best = {}
    for r in raw:
        k = _key(r.National_Number)
        if k not in best or _order(r) > _order(best[k]):
            best[k] = r
    got = {r.National_Number: r for r in jobs.latest_per_key(spark, odd).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        want = [k] + [r[c] for c in PERSONAL_INFO.column_names[1:]]
        assert list(got[k]) == want


def test_merge_twice_changes_nothing(spark, odd):
    raw = spark.read.parquet(f"{odd}/personal_info.parquet")
    mark = F.to_timestamp_ntz(F.lit("2026-02-01 00:00:00"))
    target = registry.latest_per_key(raw.where(F.col("Load_Date") < mark))
    changes = raw.where(F.col("Load_Date") >= mark)
    once = registry.merge_upsert(target, changes)
    twice = registry.merge_upsert(once, changes)
    assert collections.Counter(map(tuple, once.collect())) == collections.Counter(map(tuple, twice.collect()))
    full = registry.latest_per_key(raw.where(F.col("Load_Date").isNotNull()))
    assert collections.Counter(map(tuple, once.collect())) == collections.Counter(map(tuple, full.collect()))


def test_semi_join_and_reference_check_partition_salaries(spark, odd):
    sal = spark.read.parquet(f"{odd}/salaries.parquet")
    semi = jobs.registry_semi_join(spark, odd).count()
    refs = {r.table_name: r for r in jobs.check_references(spark, odd).collect()}["salaries"]
    assert semi + refs.orphan_rows + refs.null_keys == sal.count()


def test_gold_join_fans_out_by_registry_copies(spark, odd):
    reg = warehouse.typed_staging(spark, odd, "personal_info")
    copies = collections.Counter(r.National_Number for r in reg.select("National_Number").collect())
    sal = spark.read.parquet(f"{odd}/salaries.parquet").select(strict_long("National_Number").alias("k")).collect()
    want = sum(copies.get(r.k, 0) for r in sal)
    assert jobs.gold_salaries(spark, odd).count() == want
    assert quality.check_row_counts is not None


def _fold(name):
    text = unicodedata.normalize("NFKD", name.rstrip(" "))
    return "".join(ch for ch in text if not unicodedata.combining(ch)).casefold()


def test_collated_dimension_law(spark, odd):
    out = jobs.collated_dimension(spark, odd).collect()
    seen = set()
    for r in out:
        key = (r.Birth_Country_Code, _fold(r.Birth_Country) if r.Birth_Country is not None else None)
        assert key not in seen
        seen.add(key)
    raw = spark.read.parquet(f"{odd}/personal_info.parquet").select("Birth_Country_Code", "Birth_Country").collect()
    classes = collections.defaultdict(set)
    for r in raw:
        code = _key(r.Birth_Country_Code)
        classes[(code, _fold(r.Birth_Country) if r.Birth_Country is not None else None)].add(r.Birth_Country)
    assert len(out) == len(classes)
    for r in out:
        names = classes[(r.Birth_Country_Code, _fold(r.Birth_Country) if r.Birth_Country is not None else None)]
        assert r.name_variants == len({n for n in names if n is not None}) or (r.Birth_Country is None)
        if r.Birth_Country is not None:
            assert r.Birth_Country == min(n.encode() for n in names if n is not None).decode()


def test_dimension_lookup_keeps_every_registry_row(spark, odd):
    reg = spark.read.parquet(f"{odd}/personal_info.parquet")
    dim = jobs.gold_dim_country(spark, odd)
    per_code = collections.Counter(r.Birth_Country_Code for r in dim.collect())
    codes = [_key(r.Birth_Country_Code) for r in reg.select("Birth_Country_Code").collect()]
    want = sum(max(1, per_code.get(c, 0)) if c is not None else 1 for c in codes)
    assert jobs.dimension_lookup(spark, odd).count() == want
