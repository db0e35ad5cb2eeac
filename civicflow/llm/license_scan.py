"""Licence notices in texts, found by diagonal voting.

Every rolling word 3-gram of a text is joined to the positions where templates have the same
3-gram. A hit at text word p and template word q votes for the diagonal p - q: a faithful copy
puts all its votes on one diagonal, and an added or dropped word moves the rest to a neighbouring
one. Neighbouring diagonals are merged, and a span counts once enough of its template is there.
Short phrases must stand word for word, which is one diagonal with every vote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.common import sliced
from civicflow.llm.words import ALPHANUMERIC, hashed_words, mixed
from civicflow.session import read_table

GRAM = 3
#: in the template list this stands for no template: every text has one such gram, so that texts
#: without a notice stay in the result
MARKER = 0
MAX_TEMPLATE_GRAMS = 1_000_000


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False


PHRASES = [
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
]

#: usual wordings of public licence notices
NOTICES = [
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files, to deal in the Software without restriction"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met"),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
]


def _grams(texts: pa.Array, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram at each word, and the texts' bounds. Where the two words are a whole template
    (their hash is in ``pairs``), the gram is of these two alone."""
    words = hashed_words(texts, ALPHANUMERIC)
    grams, twos = words.grams(GRAM), words.grams(2)
    short = np.isin(twos, pairs)
    grams[short] = mixed(twos[short])
    return grams.view(np.int64), words.bounds


def _pairs(templates: list[Template]) -> np.ndarray:
    short = [t.text for t in templates if len(hashed_words(pa.array([t.text]), ALPHANUMERIC).starts) == 2]
    words = hashed_words(pa.array(short, pa.string()), ALPHANUMERIC)
    return words.grams(2)[words.bounds[:-1]]


def template_grams(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """gram, template, template_word, n_grams, label, exact: every position of every template."""
    grams, bounds = _grams(pa.array([t.text for t in templates]), _pairs(templates))
    if grams.size > MAX_TEMPLATE_GRAMS:
        raise ValueError("too many template words to send to every task")
    rows = [(MARKER, -1, 0, 1, "", False)]
    for number, template in enumerate(templates):
        words = int(bounds[number + 1] - bounds[number])
        count = max(1, words - GRAM + 1)
        rows += [(int(grams[bounds[number] + i]), number, i, count, template.label, template.exact)
                 for i in range(count)]
    return spark.createDataFrame(
        rows, "gram long, template int, template_word int, n_grams int, label string, exact boolean")


def _rolled(pairs: np.ndarray):
    def rolled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2 << 20):
            grams, bounds = _grams(batch.column(1), pairs)
            marked = np.insert(grams, bounds[1:], MARKER)
            offsets = (bounds + np.arange(bounds.size)).astype(np.int32)
            keys = [hashlib.blake2b((t or "").encode(), digest_size=16).digest()
                    for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(np.diff(bounds), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(marked))],
                names=["doc_id", "text_key", "n_words", "grams"])
    return rolled


def license_spans(docs: DataFrame, templates: list[Template], id_column: str = "doc_id",
                  text_column: str = "text", neighbours: int = 3, least_share: float = 0.8) -> DataFrame:
    """One row per row: doc_id, n_words and notices, a list of (label, exact, start_word, end_word,
    share), where share is the part of the template that was found.

    Diagonals up to ``neighbours`` apart merge; a span needs ``least_share`` of its template's
    grams and at most one and a half times its length. Null and empty texts have no words and no
    notices. Repeated rows give repeated results.
    """
    grams = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _rolled(_pairs(templates)), "doc_id long, text_key binary, n_words long, grams array<long>")
    text = ["doc_id", "text_key", "n_words"]
    hits = grams.select(*text, F.posexplode("grams").alias("word", "gram")).join(
        F.broadcast(template_grams(docs.sparkSession, templates)), "gram")
    part = [*text, "template"]
    votes = hits.groupBy(*part, "label", "exact", "n_grams", (F.col("word") - F.col("template_word")).alias("diagonal")).agg(
        F.collect_set("template_word").alias("found"), F.count("*").alias("rows"))
    ordered = Window.partitionBy(*part).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered), F.lit(0)) > F.when(
        F.col("exact"), 0).otherwise(neighbours)
    start = F.min(F.col("diagonal") + F.array_min("found"))
    end = F.max(F.col("diagonal") + F.array_max("found")) + F.least(F.lit(GRAM), F.max("n_grams") + GRAM - 1)
    spans = (votes.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(ordered))
             .groupBy(*part, "label", "exact", "n_grams", "run").agg(
                 start.alias("start_word"), end.alias("end_word"), F.max("rows").alias("rows"),
                 (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.col("n_grams")).alias("share")))
    whole = F.when(F.col("exact"), F.col("share") == 1).otherwise(
        (F.col("share") >= least_share)
        & (F.col("end_word") - F.col("start_word") <= 1.5 * (F.col("n_grams") + GRAM - 1)))
    notice = F.when((F.col("template") >= 0) & whole, F.struct("label", "exact", "start_word", "end_word", "share"))
    return (spans.groupBy(*text).agg(F.array_sort(F.collect_list(notice)).alias("notices"),
                                     F.max(F.when(F.col("template") < 0, F.col("rows"))).alias("times"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
            .select("doc_id", "n_words", "notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all ``documents``."""
    found = license_spans(read_table(spark, folder, "documents"), PHRASES + NOTICES)
    base = F.filter("notices", lambda n: n["exact"])
    starts = F.transform(base, lambda n: n["start_word"].cast("long"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))
