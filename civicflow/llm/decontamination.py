"""Benchmark items that leaked into training texts, found by BM25 search from the text's side.

The items are indexed; every passage of every text is a query. An item's score is the part of its
BM25 weight whose words the passage has, so one threshold suits short and long items. The index lists
for each word the items that it leads: an item's leading words are its rarest ones, and what the other
words weigh cannot reach the threshold alone. So a passage visits only items of which it has leading
words, and scores only those whose bound, the leading words it has and all other words, reaches the
threshold. What is found is then verified by the word 5-grams of the item's question and answer.

An item of a few words, such as a bare "Yes.", stands in many texts that have not seen the benchmark.
It counts only where it stands alone: see ShortItems.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from civicflow.llm.common import sliced, stored
from civicflow.llm.words import ALPHANUMERIC, BASE, Words, hashed_words, mixed, utf8
from civicflow.session import read_table

LEAST_SCORE = 0.7
LEAST_OVERLAP = 0.8
GRAM = 5
#: an item of fewer words is short, unless its question has GRAM words
LEAST_WORDS = 8
#: list entries that are looked at together
VISITS = 1 << 20
#: item text that one pass over the documents searches for
PASS_BYTES = 4 << 20
K1, B = 1.2, 0.75
LEAK = StructType([StructField("item_id", LongType()), StructField("first_word", LongType()),
                   StructField("score", DoubleType()), StructField("question_overlap", DoubleType()),
                   StructField("answer_overlap", DoubleType())])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    bounds = np.array([0, hashes.size])
    return Words(bounds, bounds, hashes, bounds).grams(size)[:max(0, hashes.size - size + 1)]


def overlap(side: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """For each run of GRAM words of an item's side whether the passage has it; a shorter side is
    one run."""
    size = min(GRAM, side.size)
    return np.isin(grams(side, size), grams(passage, size)) if size else np.zeros(0, bool)


@dataclass
class Item:
    """``number`` tells apart items that share an id, or have none."""

    number: int
    item_id: int | None
    question: np.ndarray
    answer: np.ndarray


def run_hashes(hashes: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``firsts``."""
    run = hashes[firsts]
    for step in range(1, size):
        run = mixed(run * np.uint64(BASE) + hashes[firsts + step])
    return run


class ShortItems:
    """Items that say too little to be found within other text.

    An item of fewer than GRAM words counts only where it is the whole text. One of GRAM words or
    more may also be a whole line or two lines that follow each other, question and answer."""

    def __init__(self, items: list[Item]):
        self.held: dict[int, dict[int, list[Item]]] = {}
        for item in items:
            words = np.concatenate([item.question, item.answer])
            key = int(run_hashes(words, np.zeros(1, np.int64), words.size)[0])
            self.held.setdefault(words.size, {}).setdefault(key, []).append(item)

    @staticmethod
    def is_short(question: np.ndarray, answer: np.ndarray) -> bool:
        return question.size < GRAM and 0 < question.size + answer.size < LEAST_WORDS

    def search(self, texts: pa.Array, text: Words) -> Iterator[tuple[int, int, Item]]:
        """Row, first word and item of all places where an item stands alone."""
        if not self.held:
            return
        breaks = np.flatnonzero(utf8(texts)[0] == ord("\n"))
        lines = np.unique(np.concatenate([text.bounds, np.searchsorted(text.starts, breaks)]))
        owner = np.searchsorted(text.bounds, lines, "right") - 1
        pairs = np.flatnonzero(owner[:-2] == owner[1:-1])
        whole = np.stack([text.bounds[:-1], text.bounds[1:]])
        either = np.concatenate([whole, np.stack([lines[:-1], lines[1:]]), np.stack([lines[pairs], lines[pairs + 2]])], axis=1)
        for size, held in self.held.items():
            first, last = whole if size < GRAM else either
            first = np.unique(first[last - first == size])
            for at, key in zip(first.tolist(), run_hashes(text.hashes, first, size).tolist()):
                for item in held.get(key, ()):
                    yield int(np.searchsorted(text.bounds, at, "right")) - 1, at, item


@dataclass
class Scored:
    """An item with its distinct words, as places in the index's vocabulary, and their parts in its score."""

    item: Item
    words: np.ndarray
    weights: np.ndarray


class Block:
    """Items of like length, the longest with ``length`` words, and the lists of their leading words."""

    def __init__(self, items: list[Scored], length: int, rarity: np.ndarray, least_score: float):
        self.items, self.length = items, length
        words, owners, weights, self.rest = [], [], [], np.zeros(len(items))
        for i, scored in enumerate(items):
            order = np.argsort(-rarity[scored.words], kind="stable")
            own = scored.weights[order]
            leading = np.cumsum(own) - own < 1 - least_score / 2
            words.append(scored.words[order][leading])
            weights.append(own[leading])
            owners.append(np.full(words[-1].size, i))
            self.rest[i] = own[~leading].sum()
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        self.words, first = np.unique(word[order], return_index=True)
        self.first = np.append(first, word.size)
        self.owners, self.weights = np.concatenate(owners)[order].astype(np.int32), np.concatenate(weights)[order]

    def candidates(self, text: Words, places: np.ndarray, known: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int, int]]:
        """Row, first word, end and item of all passages whose bound reaches the threshold. ``known``
        has the vocabulary's number for the words at ``places``.

        Passages are twice as long as the longest item and overlap by half, so each item is whole in one."""
        at = np.minimum(np.searchsorted(self.words, known), self.words.size - 1)
        hit = self.words[at] == known
        at, places = at[hit], places[hit]
        halves = np.maximum(1, -(-np.diff(text.bounds) // self.length))
        base = np.append(0, np.cumsum(halves))
        row = np.searchsorted(text.bounds, places, "right") - 1
        half = (places - text.bounds[row]) // self.length
        after, before = (half < halves[row] - 1) | (half == 0), half > 0
        passage = np.concatenate([(base[row] + half)[after], (base[row] + half - 1)[before]])
        passage, at = np.divmod(np.unique(passage * self.words.size + np.concatenate([at[after], at[before]])), self.words.size)
        counts = self.first[at + 1] - self.first[at]
        visits, start = np.cumsum(counts), 0
        while start < passage.size:
            end = max(start + 1, int(np.searchsorted(visits, visits[start] + VISITS)))
            end = int(np.searchsorted(passage, passage[end - 1], "right"))
            count = counts[start:end]
            entry = np.arange(count.sum()) + np.repeat(self.first[at[start:end]] - np.cumsum(count) + count, count)
            pairs, which = np.unique(np.repeat(passage[start:end], count) * len(self.items) + self.owners[entry], return_inverse=True)
            bound = np.bincount(which, self.weights[entry]) + self.rest[pairs % len(self.items)]
            for pair in pairs[bound >= least_score - 1e-9].tolist():
                place, item = divmod(pair, len(self.items))
                row = int(np.searchsorted(base, place, "right")) - 1
                first = int(text.bounds[row] + (place - base[row]) * self.length)
                yield row, first, min(first + 2 * self.length, int(text.bounds[row + 1])), item
            start = end


@dataclass
class Statistics:
    """How many items of the whole benchmark have each of ``words``, which rise; the number of all
    items and their usual number of words."""

    words: np.ndarray
    frequency: np.ndarray
    items: int
    usual: float


class Index:
    """Inverted index of benchmark items; its size grows with the items' text."""

    def __init__(self, items: list[tuple[int, str, str]], known: Statistics, least_score: float):
        sides = [hashed_words(pa.array([i[side] or "" for i in items], pa.string()), ALPHANUMERIC) for side in (1, 2)]
        # copies, so that an item holds no more than its own words
        words = [[s.hashes[a:b].copy() for a, b in zip(s.bounds, s.bounds[1:])] for s in sides]
        held = [Item(n, item[0], *pair) for n, (item, pair) in enumerate(zip(items, zip(*words))) if pair[0].size + pair[1].size]
        self.short = ShortItems([i for i in held if ShortItems.is_short(i.question, i.answer)])
        self.words, self.least_score = known.words, least_score
        rarity = np.log(1 + (known.items - known.frequency + 0.5) / (known.frequency + 0.5))
        rest = sorted((i for i in held if not ShortItems.is_short(i.question, i.answer)), key=lambda i: i.question.size + i.answer.size)
        self.blocks, part, longest = [], [], 0
        for item in rest:
            whole = np.concatenate([item.question, item.answer])
            if whole.size > longest:
                if part:
                    self.blocks.append(Block(part, length, rarity, least_score))
                part, longest = [], 1.5 * whole.size
            terms, times = np.unique(np.searchsorted(self.words, whole), return_counts=True)
            own = rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * whole.size / known.usual))
            part.append(Scored(item, terms, own / own.sum()))
            length = whole.size
        if part:
            self.blocks.append(Block(part, length, rarity, least_score))

    def search(self, texts: pa.Array, least_overlap: float) -> list[list[dict]]:
        """For each text its verified items, each once, with the best passage."""
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        if not self.words.size:
            return [[] for _ in found]
        text = hashed_words(texts, ALPHANUMERIC)
        for row, at, item in self.short.search(texts, text):
            found[row].setdefault(item.number, {
                "item_id": item.item_id, "first_word": at - int(text.bounds[row]), "score": 1.0,
                "question_overlap": 1.0, "answer_overlap": 1.0})
        number = np.minimum(np.searchsorted(self.words, text.hashes), self.words.size - 1)
        places = np.flatnonzero(self.words[number] == text.hashes)
        for block in self.blocks:
            for row, a, b, i in block.candidates(text, places, number[places], self.least_score):
                scored = block.items[i]
                item, passage = scored.item, text.hashes[a:b]
                score = float(scored.weights[np.isin(self.words[scored.words], passage)].sum())
                best = found[row].get(item.number)
                if score < self.least_score or best and score <= best["score"]:
                    continue
                hits = [overlap(side, passage) for side in (item.question, item.answer)]
                if np.concatenate(hits).mean() >= least_overlap:
                    found[row][item.number] = {
                        "item_id": item.item_id, "first_word": int(a - text.bounds[row]), "score": score,
                        "question_overlap": float(hits[0].mean()) if hits[0].size else 1.0,
                        "answer_overlap": float(hits[1].mean()) if hits[1].size else 1.0}
        return [[leak for _, leak in sorted(f.items())] for f in found]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of each item, and how often it has it."""
    for batch in sliced(batches):
        sides = [hashed_words(batch.column(side), ALPHANUMERIC) for side in (1, 2)]
        found = [np.unique(np.concatenate([s.hashes[s.bounds[row]:s.bounds[row + 1]] for s in sides]), return_counts=True)
                 for row in range(batch.num_rows)]
        owner = np.repeat(np.arange(len(found)), [words.size for words, _ in found])
        words, times = (np.concatenate(part) for part in zip(*found))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(words.view(np.int64)), pa.array(times, pa.int64())],
                                         names=["item_id", "word", "times"])


def indexes(items: DataFrame, least_score: float = LEAST_SCORE) -> Iterator[Index]:
    """Indexes of bounded size that hold all ``items`` (item_id, question, answer) between them.

    How rare a word is and how long an item usually is are counted over all of them."""
    items = stored(items.select(F.col("item_id").cast("long"), F.col("question").cast("string"), F.col("answer").cast("string")).distinct(),
                   "benchmark-items")
    words = stored(items.mapInArrow(_item_words, "item_id long, word long, times long"), "benchmark-words")
    size, count = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer"))), F.count("*")).first()
    total = words.agg(F.sum("times")).first()[0] or 0
    passes = 1 + (size or 0) // PASS_BYTES
    own = F.pmod(F.xxhash64("item_id"), F.lit(passes))  # items with one id come together
    frequency = words.groupBy("word").agg(F.count("*").alias("items"), F.collect_set(own).alias("passes"))
    for number in range(passes):
        part = frequency.where(F.array_contains("passes", F.lit(number).cast("long"))).select("word", "items").toArrow()
        hashes = part["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        known = Statistics(hashes[order], part["items"].to_numpy()[order], count, max(1, total) / max(1, count))
        yield Index([tuple(row) for row in items.where(own == number).orderBy("item_id", "question", "answer").collect()], known, least_score)


def _searched(index, least_overlap: float):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 4 << 20):
            leaks = index.value.search(batch.column(0), least_overlap)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(leaks, kind)], names=[*batch.schema.names[1:], "leaks"])
    return searched


def question_and_answer(items: DataFrame) -> DataFrame:
    """item_id, question, answer from item_id and text: the last sentence is the answer."""
    question = F.regexp_extract("text", r"(?s)^(.*[.?!:])\s+\S", 1)
    return items.select("item_id", "text", question.alias("question")).select(
        "item_id", "question", F.col("text").substr(F.length("question") + 1, F.length("text")).alias("answer"))


def with_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE,
               least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """The rows of ``docs`` with a last column ``leaks``: the items (item_id, question, answer)
    that the text holds, each with its first word's place, score and overlaps.

    Letters count without case, marks not at all. Null and empty texts and items match nothing.
    Items that share an id with different texts are searched for each; so are items without an id.
    Items of a few words count only where they stand alone, as ShortItems says.
    Items are searched for in passes of bounded size, so a large benchmark costs more passes over
    the texts, each of which writes them anew, but not more memory. A row keeps its other columns, but
    for one called leaks, and repeated rows stay.
    """
    docs = docs.drop("leaks")
    spark, names = docs.sparkSession, docs.columns
    leaks = docs.withColumn("leaks", F.array().cast(ArrayType(LEAK)))
    for number, index in enumerate(indexes(items, least_score)):
        if number:  # passes that run at once would hold their indexes at once
            leaks = stored(leaks, "searched-texts")
        index = spark.sparkContext.broadcast(index)
        before = leaks.withColumnRenamed("leaks", "_before")
        schema = before.withColumn("leaks", F.array().cast(ArrayType(LEAK))).schema
        searched = before.select(F.col("text").alias("_searched_text"), "*").mapInArrow(
            _searched(index, least_overlap), schema)
        leaks = searched.select(*names, F.concat("_before", "leaks").alias("leaks"))
    return leaks


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each leak of a ``benchmark`` item into ``documents``: doc_id, item_id, where and how sure."""
    items = question_and_answer(read_table(spark, folder, "benchmark"))
    found = with_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), items)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
