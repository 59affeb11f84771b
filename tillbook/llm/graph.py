"""Intermediate tables and connected components for jobs that link rows."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import new_run_dir

SLOTS = 1 << 20
FILE_ROWS = 1 << 20  # edges in a file; small graphs need no more than one
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that this process has saved


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `saved` has returned, once nothing is going to read them any more."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key (a hash) is in `wanted`, a table with that one column.

    Before the join, a table of the keys' remainders sorts out most other rows, so that long texts which nobody wants
    are not shuffled. It has at most SLOTS rows of one number, whatever the size of `wanted`.
    """
    slot = F.pmod(F.col(key), F.lit(SLOTS)).cast("int")
    slots = wanted.select(slot.alias("_slot")).distinct()
    return rows.join(F.broadcast(slots), slot == F.col("_slot"), "left_semi").join(wanted, key, "left_semi")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hook neighbours to the smallest node around: the larger ones of each node, or the smaller ones.

    `edges` has node > root. The smallest neighbour comes from an aggregation and is joined back, so a
    node with very many neighbours is combined before the shuffle and split by Spark in the join.
    """
    if larger:
        around = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        around = edges
    least = around.groupBy("node").agg(F.min("root").alias("least"))
    near = around.join(least, "node")
    low = F.least("node", "least")
    if larger:
        out = near.where("root > node").select(F.col("root").alias("node"), low.alias("root"))
    else:
        out = near.select(F.col("root").alias("node"), F.col("least").alias("root")).union(least.select("node", F.col("least").alias("root")))
    return out.where("node > root").distinct()


def _tangled(edges: DataFrame) -> tuple[int, int]:
    """The number of edges, and of nodes that keep them from being labels: with several roots, or root of others."""
    ends = edges.select(F.col("node").alias("id"), F.lit(1).alias("up")).union(edges.select(F.col("root").alias("id"), F.lit(0).alias("up")))
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return tuple(nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.count_if((F.col("up") > 1) | (F.col("up") == 1) & (F.col("least") == 0))).first())


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a graph with the smallest node that they are connected to.

    Takes distinct pairs of longs a and b, best from a stored table, as they are read several times. Returns node and
    root, a row for each node that has an edge to another. Large-star and small-star steps alternate until every
    node hangs on its root alone, which takes a number of steps logarithmic in the size of the largest component.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    before = None
    while True:
        size, tangled = _tangled(links)
        if not tangled:
            return links.union(links.select(F.col("root").alias("node"), "root").distinct())
        # A step never adds edges, so their number tells how many files are enough.
        links = saved(_star(_star(links, larger=True), larger=False).coalesce(1 + size // FILE_ROWS), "components")
        if before is not None:
            discard(before)
        before = links
