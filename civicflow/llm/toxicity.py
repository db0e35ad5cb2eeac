"""Toxic texts, found by a support vector machine on a subsequence string kernel.

The kernel compares two words by the letter triples they share, letters in order but not
necessarily adjacent; a triple counts less the wider it is spread. An insult with an inserted or
missing letter so stays close to the plain one, as does one with an unseen ending. Marks inside a
word are dropped and single letters in a row are joined before words are compared.

Labels stand on whole texts. Words seen almost only in toxic texts give the positive examples, other
words of clean texts the negative ones, and the clean words that a first model likes most are added as
examples for the next. A Nystrom map of the kernel on some landmark words makes the machine
linear, and since the kernel is a sum over triples, all landmarks fold into one weight per triple:
scoring a text is a table lookup for each of its triples. The text's score is a probability fitted
on the labelled texts, from its worst word, how many different words are on the toxic side, and its
length: a long clean text meets one such word by chance, an insulting one holds several.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import sliced, stored
from civicflow.llm.words import LOWER, utf8
from civicflow.session import read_table

#: training texts taken of each label at most, chosen by a hash of the id
TEXTS_PER_LABEL = 5_000
EXAMPLES = 4_000
LANDMARKS = 256
ROUNDS = 3
DECAY = 0.7
#: distances of a triple's second and third letter from its first
SPREADS = [(a, b) for b in range(2, 6) for a in range(1, b)]
THRESHOLD = 0.7
#: a toxic word is so many times as frequent in toxic texts as in clean ones; best by F1 over folds of training texts
LIFT = 10
LOWEST = -9.0

DROPPED, START = 255, 63
#: letter codes: a-z, one for digits, the rest shared by the letters of other scripts
CODES = np.full(256, DROPPED, np.uint8)
CODES[ord("a"):ord("z") + 1] = np.arange(1, 27)
CODES[ord("0"):ord("9") + 1] = 27
CODES[0x80:0xC0] = 28 + np.arange(64) % 35
CODES[[0x20, *range(0x09, 0x0E)]] = START


@dataclass
class Letters:
    """Texts as letter codes, each word led by a START; row i has the words rows[i] to rows[i + 1]."""

    codes: np.ndarray
    words: np.ndarray
    rows: np.ndarray


def letters(texts: pa.Array) -> Letters:
    data, offsets = utf8(texts)
    codes = np.insert(CODES[LOWER[data]], offsets, START)  # each text also begins with a START
    row_starts = offsets + np.arange(offsets.size)
    kept = codes != DROPPED
    row_starts = np.cumsum(kept)[row_starts] - 1
    codes = codes[kept]
    starts = np.flatnonzero(codes == START)
    single = np.diff(starts, append=codes.size) == 2
    joined = np.zeros(starts.size, bool)
    joined[1:] = single[1:] & single[:-1]
    joined[np.searchsorted(starts, row_starts)] = False
    kept = np.ones(codes.size, bool)
    kept[starts[joined]] = False
    row_starts = np.cumsum(kept)[row_starts] - 1
    codes = codes[kept]
    words = np.flatnonzero(codes == START)
    return Letters(codes, words, np.searchsorted(words, row_starts))


def _triples(text: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each spread: where its triples start, their numbers and their weight in the kernel."""
    codes = text.codes.astype(np.int32)
    word = np.cumsum(text.codes == START, dtype=np.int32)
    for second, third in SPREADS:
        if codes.size <= third:
            continue
        at = np.flatnonzero(word[:-third] == word[third:])
        yield at, codes[at] << 12 | codes[at + second] << 6 | codes[at + third], DECAY ** third


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Kernel norm of a word of this length, its START included, if no triple occurs twice."""
    squares = sum(DECAY ** (2 * third) * np.maximum(0, lengths - third) for _, third in SPREADS)
    return np.sqrt(np.maximum(squares, DECAY ** 4))


def word_values(text: Letters, table: np.ndarray) -> np.ndarray:
    """For each word the sum of its triples' entries in ``table``, by the kernel's weights."""
    sums = np.zeros(text.codes.size)
    for at, triple, weight in _triples(text):
        sums[at] += weight * table[triple]
    return np.add.reduceat(sums, text.words) / _norms(np.diff(text.words, append=text.codes.size))


def _expanded(words: Letters, factors: np.ndarray) -> np.ndarray:
    """Table of the kernel's features of the given words, each times its factor."""
    table = np.zeros(1 << 18)
    lengths = np.diff(words.words, append=words.codes.size)
    factors = np.repeat(factors / _norms(lengths), lengths)
    for at, triple, weight in _triples(words):
        np.add.at(table, triple, weight * factors[at])
    return table


def kernel_matrix(words: Letters, marks: Letters) -> np.ndarray:
    """Kernel of each word with each landmark."""
    lengths = np.diff(marks.words, append=marks.codes.size)
    owner, norms = np.repeat(np.arange(lengths.size), lengths), _norms(lengths)
    found = list(_triples(marks))
    known = np.unique(np.concatenate([triple for _, triple, _ in found]))
    features = np.zeros((known.size + 1, lengths.size), np.float32)  # the last row: in no landmark
    for at, triple, weight in found:
        np.add.at(features, (np.searchsorted(known, triple), owner[at]), weight / norms[owner[at]])
    lengths = np.diff(words.words, append=words.codes.size)
    owner, kernel = np.repeat(np.arange(lengths.size), lengths), np.zeros((lengths.size, features.shape[1]))
    for at, triple, weight in _triples(words):
        row = np.minimum(np.searchsorted(known, triple), known.size - 1)
        shared = known[row] == triple
        row, word = row[shared], owner[at[shared]]
        if word.size:
            first = np.flatnonzero(np.diff(word, prepend=-1))
            kernel[word[first]] += weight * np.add.reduceat(features[row], first, axis=0)
    return kernel / _norms(lengths)[:, None]


def _words(values: list[str]) -> Letters:
    """Single words; the START that ends the last one is dropped, so word i is value i."""
    text = letters(pa.array(values, pa.string()))
    return Letters(text.codes[:-1], text.words[:-1], text.rows)


def trained_table(positive: list[str], negative: list[str], landmarks: int = LANDMARKS,
                  penalty: float = 0.001) -> tuple[np.ndarray, float]:
    """Triple weights and offset of a squared-hinge machine that parts the two lists of words."""
    def spaced(words: list[str], count: int) -> list[str]:
        return words[::max(1, len(words) // count)][:count]

    marks = spaced(positive, landmarks // 2) + spaced(negative, landmarks // 2)
    chosen = _words(marks)
    kernel = np.concatenate([kernel_matrix(_words(part), chosen) for words in (positive, negative)
                             for part in (words[i:i + 2_000] for i in range(0, len(words), 2_000))])
    between = kernel_matrix(chosen, chosen)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = np.column_stack([kernel @ root, np.ones(len(kernel))])
    sign = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    share = np.where(sign > 0, len(negative) / max(1, len(positive)), 1.0)
    ridge = penalty * len(sign) * np.eye(features.shape[1]) / 100
    plane = np.zeros(features.shape[1])
    for _ in range(30):
        wrong = sign * (features @ plane) < 1
        active = features[wrong] * share[wrong, None]
        new = np.linalg.solve(ridge + active.T @ features[wrong], active.T @ sign[wrong])
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return _expanded(chosen, root @ plane[:-1]), float(plane[-1])


def text_features(texts: pa.Array, table: np.ndarray, offset: float) -> np.ndarray:
    """For each text the value of its worst word, cut at the machine's margins, and the logarithms of how many different words are
    on the toxic side and of how many words there are."""
    text = letters(texts)
    if not len(texts):
        return np.zeros((0, 3))
    values = word_values(text, table) + offset
    blank = np.diff(text.words, append=text.codes.size) == 1
    values[blank] = LOWEST
    owner = np.repeat(np.arange(len(texts)), np.diff(text.rows[:-1], append=values.size))
    # a word's value names it well enough to tell different words apart
    hits = np.unique(np.stack([owner[values > 0], values[values > 0]]), axis=1)[0].astype(np.int64)
    counts = [np.bincount(rows, minlength=len(texts)) for rows in (hits, owner[~blank])]
    return np.column_stack([np.clip(np.maximum.reduceat(values, text.rows[:-1]), -1, 1), *np.log1p(counts)])


def worst_words(texts: pa.Array, table: np.ndarray, offset: float) -> np.ndarray:
    """For each text the value of its worst word; LOWEST if it has none."""
    text = letters(texts)
    if not len(texts):
        return np.zeros(0)
    values = word_values(text, table) + offset
    values[np.diff(text.words, append=text.codes.size) == 1] = LOWEST
    return np.maximum.reduceat(values, text.rows[:-1])


def logistic_fit(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slopes and, last, the intercept that turn rows of values into probabilities (Platt's smoothed targets)."""
    hits = labels.sum()
    goal = np.where(labels == 1, (hits + 1) / (hits + 2), 1 / (len(labels) - hits + 2))
    weight = np.where(labels == 1, 0.5 / max(1, hits), 0.5 / max(1, len(labels) - hits))
    design = np.column_stack([values, np.ones(len(values))])
    fit = np.zeros(design.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (weight * (chance - goal)) + 1e-5 * fit
        curve = (design * (weight * chance * (1 - chance))[:, None]).T @ design + 1e-5 * np.eye(fit.size)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return fit


@dataclass
class Model:
    table: np.ndarray
    offset: float
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        values = text_features(texts, self.table, self.offset) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's words, each once, with the word before its first place.

    A long text so counts no more for its words than a short one, and copies of a text give the same pairs."""
    for batch in sliced(batches):
        found = []
        for text in batch.column(0).to_pylist():
            words = (text or "").lower().split()
            first = dict(reversed([*zip(words, ["", *words])]))
            found.append([pair for pair in first.items() if len(pair[0]) < 40])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        pairs = [pair for text in found for pair in text]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string()),
             batch.column(1).take(pa.array(np.repeat(np.arange(len(found)), sizes)))], names=["word", "before", "toxic"])


def _with_column(batches, compute, name):
    for batch in batches:
        for part in sliced(iter([batch]), 2 << 20):
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(compute(part.column(0)))],
                                             names=[*part.schema.names[1:], name])


def evidence(share: float, words: int, chance: float = 1.0) -> float:
    """How many uses, all in toxic texts, set a word apart, if toxic texts hold ``share`` of all uses:
    so many that of ``words`` words only about ``chance`` would have them by luck."""
    return max(3.0, np.log(chance / words) / np.log(share))


def train(texts: DataFrame) -> Model | None:
    """A model from labelled texts (text, toxic); None if either label is missing.

    The texts must be a bounded sample; only word counts and numbers come to the driver."""
    rows = stored(texts.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int")), "toxicity-texts")
    # counted by the different words before them: a word that only copies of one text share counts once
    uses = rows.mapInArrow(_word_rows, "word string, before string, toxic int").distinct()
    words = stored(uses.groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "toxicity-words")
    total = words.agg(F.count("*").alias("n"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not total.bad or not total.good:
        return None
    least = evidence(total.bad / (total.bad + total.good), total.n)
    toxic = (F.col("bad") >= least) & (F.col("bad") * total.good >= LIFT * F.col("good") * total.bad)
    bad = words.where(toxic).orderBy(F.desc("bad"), "word").limit(EXAMPLES)
    positive = [r.word for r in bad.collect()]
    clean = words.where((F.col("good") > 0) & ~toxic)
    good = clean.withColumn("draw", F.xxhash64("word"))
    negative = [r.word for r in good.orderBy("draw").limit(EXAMPLES).collect()]
    if not positive or not negative:
        return None
    for _ in range(ROUNDS):
        table, offset = trained_table(positive, negative)
        liked = clean.select("word", F.col("word").alias("name")).mapInArrow(
            lambda batches: _with_column(batches, lambda t: worst_words(t, table, offset), "value"), "name string, value double")
        hard = [r.name for r in liked.where("value > -0.5").orderBy(F.desc("value"), "name").limit(EXAMPLES // 2).collect()]
        new = sorted(set(hard) - set(negative))
        if not new:
            break
        negative += new
    values = rows.mapInArrow(lambda batches: _with_column(
        batches, lambda t: text_features(t, table, offset).tolist(), "value"), "toxic int, value array<double>").toPandas()
    return Model(table, offset, logistic_fit(np.array(values["value"].tolist()), values["toxic"].to_numpy()))


def held_out(id_column: str = "doc_id"):
    """Documents whose labels are kept for testing: a third, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> DataFrame:
    """text, toxic: at most ``per_label`` training texts of either label."""
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).withColumn("draw", F.xxhash64("doc_id"))
    chosen = [usable.where(F.col("toxic") == label).orderBy("draw", "doc_id").limit(per_label) for label in (0, 1)]
    sample = chosen[0].unionByName(chosen[1]).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``docs`` with a last column ``toxicity`` from 0 to 1 (without a model: 0).

    Null and empty texts are scored like any other and come out low. Repeated rows get the same score."""
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    names = docs.columns
    scored = docs.select(F.col("text").alias("_scored_text"), "*").mapInArrow(
        lambda batches: _with_column(batches, model.scores, "toxicity"),
        docs.withColumn("toxicity", F.lit(0.0)).schema)
    return scored.select(*names, "toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from two thirds of their ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(labelled_sample(docs, read_table(spark, folder, "labels")))
    scored = toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
