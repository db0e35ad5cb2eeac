"""A corpus for language-model training from raw documents, in five stages.

Toxic documents go, repeated lines go, one document of each group of near duplicates stays,
documents that hold benchmark items go, and what is left is encoded. Each stage reads what the one
before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import screened, stored
from civicflow.llm.decontamination import question_and_answer, with_leaks
from civicflow.llm.line_dedup import without_repeated_lines
from civicflow.llm.ngram_join import similar_documents
from civicflow.llm.pieces import default_model, encoded_texts
from civicflow.llm.toxicity import THRESHOLD, labelled_sample, toxicity, train
from civicflow.session import read_table

#: near duplicates share 80 % of their five-word shingles
SHINGLE_WORDS, PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold, by a model learnt from ``labels``."""
    model = train(labelled_sample(docs, read_table(spark, folder, "labels")))
    return toxicity(docs, model).where(F.col("toxicity") < THRESHOLD).drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one; n_chars follows the text."""
    shorter = without_repeated_lines(docs).drop("lines_removed")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns) \
        if "n_chars" in docs.columns else shorter


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the row with the smallest id; a null id comes last.

    Rows are judged one by one, by their texts: repeated rows and rows without an id are copies like
    any other, and a row stays if only another one with its id is a copy. Texts without words are in
    no group; of them only rows that repeat both id and text go."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows, "_row", size=SHINGLE_WORDS, percent=PERCENT).withColumnRenamed("doc_id", "_row")
    own = rows.select("_row", F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    wordless = F.col("n_shingles") == 0
    placed = stored(groups.join(own, "_row").select(
        "_row", "id", F.when(~wordless, F.col("component_id")).alias("group"),
        F.when(wordless, F.struct("id", "text_key")).alias("repeat")), "near-duplicate-groups")
    stays = placed.groupBy("group", "repeat").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row"))["_row"].alias("_row"))
    goes = stored(placed.select("_row").join(stays, "_row", "left_anti"), "near-duplicate-rows")
    judged = screened(rows, "_row", goes)
    return judged.where(~F.col("_maybe")).unionByName(
        judged.where("_maybe").join(goes, "_row", "left_anti")).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    items = question_and_answer(read_table(spark, folder, "benchmark"))
    return with_leaks(docs, items).where(F.size("leaks") == 0).drop("leaks")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encoded_texts(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus: every stage applied to ``documents`` in turn."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.lower().replace(" ", "-"))
    return docs
