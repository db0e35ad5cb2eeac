"""Connected components of an undirected graph, as repeated joins.

Every label is a node of the same component and labels only fall. Each round shrinks the edges to
the labels of their ends and drops those within one label. Every label then takes the smallest label
across its edges (hooking its whole tree below it), and every node jumps to its own label's label.
Trees merge at their roots and paths halve, so the rounds grow with the logarithm of a component's
size, while each round has fewer edges than the one before. A label that leaves its old parent for a
smaller one leaves an edge between the two, so no connection is lost. A round that changes no label
proves that no edge joins different labels, so each component carries one label, which is its
smallest node.

Each step of a round is written once as Parquet below the shared checkpoint folder and read back:
lineage stays short, a lost executor costs a read, and adaptive execution can split the joins on
a label that most nodes share, which it does only for joins of stored tables. A step is removed
once a later one has replaced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import fresh_folder


def stored(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written once to a fresh folder below the shared root, read back; and the folder."""
    path = fresh_folder(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Remove a round's folder, which this run wrote, once a newer round has replaced it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """node, label: each end of an edge (a, b) with the smallest node of its component.

    Rows with a null end are ignored; an edge from a node to itself makes it a component. Rounds
    go on until nothing changes."""
    spark = edges.sparkSession
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges, edges_path = stored(both)
    edges_paths = [edges_path]
    labels, labels_path = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    while True:
        ends = edges.join(labels.select(F.col("node").alias("a"), F.col("label").alias("label_a")), "a").join(
            labels.select(F.col("node").alias("b"), F.col("label").alias("label_b")), "b")
        pairs, pairs_path = stored(ends.where(F.col("label_a") != F.col("label_b")).select(
            F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
        offers = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("offer"))
        stepped, stepped_path = stored(labels.join(offers, "node", "left").select(
            "node", F.least("label", "offer").alias("label"), F.col("label").alias("before")))
        jumps = stepped.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped, jumped_path = stored(stepped.join(jumps, "label", "left").select(
            "node", F.least("label", "next").alias("label"), "before"))
        for path in [labels_path, *edges_paths]:
            remove(spark, path)
        # the previous label rides along, so the change test reads one table alone
        labels, labels_path = jumped.select("node", "label"), jumped_path
        edges_paths = [pairs_path, stepped_path]
        if jumped.where(F.col("label") != F.col("before")).isEmpty():
            for path in edges_paths:
                remove(spark, path)
            return labels
        left = stepped.where((F.col("label") != F.col("before")) & (F.col("before") != F.col("node")))
        edges = pairs.unionByName(left.select(F.col("label").alias("a"), F.col("before").alias("b"))).unionByName(
            left.select(F.col("before").alias("a"), F.col("label").alias("b")))
