"""Family graphs of the civil registry: ancestry depth and connected family clusters.

Both are iterative graph computations expressed as repeated joins and aggregates over
an edge table, one shuffle per round; the number of rounds follows the depth of the
family trees, not the number of people. Every round's state is written as a Parquet
table below the shared checkpoint folder and read back, so lineage stays one round long,
a lost executor recomputes at most one round, and each round is computed once (a
``DataFrame.checkpoint`` would run the round a second time to write it). Ancestry keeps
every round's folder, since together they hold the result; a round of cluster labels is
removed once the next round has replaced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.casts import strict_long
from civicflow.operators.components import connected_components, remove, stored

KEY = "National_Number"
PARENTS = ("Father_National_Number", "Mother_National_Number")

def _written(df: DataFrame) -> DataFrame:
    return stored(df)[0]


def parent_links(registry: DataFrame) -> DataFrame:
    """Distinct (child, parent) pairs from every registry row, both numbers as bigint."""
    keyed = registry.select(strict_long(KEY).alias("child"), *[strict_long(p).alias(p) for p in PARENTS])
    links = keyed.select("child", F.explode(F.array(*[F.col(p) for p in PARENTS])).alias("parent"))
    return links.where(F.col("child").isNotNull() & F.col("parent").isNotNull()).distinct()


def family_generations(registry: DataFrame) -> DataFrame:
    """Per citizen: depth of known ancestry inside the registry and distinct counted parents.

    depth 0: no counted parent (a parent counts only when it is a citizen); otherwise
    1 + the greatest parent depth. Rounds resolve every citizen whose counted parents are
    all resolved; what never resolves lies on a cycle or above one and gets NULL."""
    citizens = registry.select(strict_long(KEY).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    links = parent_links(registry).join(
        citizens.withColumnRenamed(KEY, "parent"), "parent", "left_semi"
    )
    links = _written(links)
    parents = links.groupBy("child").agg(F.count(F.lit(1)).cast("int").alias("parents"))
    base = citizens.join(parents.withColumnRenamed("child", KEY), KEY, "left").select(
        KEY, F.coalesce("parents", F.lit(0)).cast("int").alias("parents")
    )
    base = _written(base)

    spark = registry.sparkSession
    # the resolved set is the union of every round's folder, so a round writes only its news
    frontier, first_path = stored(base.where(F.col("parents") == 0).select(KEY, F.lit(0).alias("depth")))
    round_paths = [first_path]
    while True:
        resolved = spark.read.parquet(*round_paths)
        # children that have at least one parent in the newest frontier are candidates
        candidates = links.join(frontier.select(F.col(KEY).alias("parent")), "parent", "left_semi").select(
            "child"
        ).distinct()
        cand_links = links.join(candidates, "child", "left_semi")
        done = cand_links.join(
            resolved.select(F.col(KEY).alias("parent"), "depth"), "parent", "left"
        ).groupBy("child").agg(
            F.count("depth").alias("_known"),
            F.count(F.lit(1)).alias("_all"),
            F.max("depth").alias("_max"),
        )
        new = (
            done.where(F.col("_known") == F.col("_all"))
            .select(F.col("child").alias(KEY), (F.col("_max") + 1).cast("int").alias("depth"))
            .join(resolved.select(KEY), KEY, "left_anti")
        )
        new, new_path = stored(new)
        if new.limit(1).count() == 0:
            remove(spark, new_path)
            break
        round_paths.append(new_path)
        frontier = new
    resolved = spark.read.parquet(*round_paths)
    return base.join(resolved, KEY, "left").select(KEY, "depth", "parents")


def household_components(registry: DataFrame) -> DataFrame:
    """Connected family clusters, each node labelled by the smallest number in its cluster.

    Nodes are registry keys and every recorded parent number; edges join a child to each
    parent, undirected."""
    keys = registry.select(strict_long(KEY).alias("node")).where(F.col("node").isNotNull()).distinct()
    # an edge to itself makes a citizen without recorded family a cluster of one
    edges = parent_links(registry).toDF("a", "b").unionByName(keys.select(F.col("node").alias("a"), F.col("node").alias("b")))
    labels = connected_components(edges)
    # stored first: adaptive execution then splits the join on a cluster that holds most nodes
    sizes = _written(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")))
    registered = keys.select(F.col("node"), F.lit(True).alias("_reg"))
    return (
        labels.join(sizes, "label")
        .join(registered, "node", "left")
        .select(
            F.col("node").alias(KEY),
            F.col("label").alias("component"),
            "component_size",
            F.coalesce("_reg", F.lit(False)).alias("registered"),
        )
    )
