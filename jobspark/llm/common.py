"""Helpers shared by the corpus operators: saved intermediates and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.session import checkpoint_root, scratch_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Later steps then survive lost executors without repeating this one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as a Parquet table, so that the planner sees a plain scan with its true size."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``labels`` that the links a[i]-b[i] connect.

    ``labels[i]`` is the smallest position of i's group; the result keeps that form.
    """
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(flat := labels[labels], labels):
            labels = flat
    return labels


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long), as (node, root): root is the smallest node reached.

    Links are rewired in alternating steps: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows,
    until every component is a star around its smallest node. Both steps
    are an aggregate and a join, so a node with very many links is combined
    before the shuffle and split in the join. Only nodes that have a smaller
    one in their component appear; all others are their own root.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = saved(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        paired = wide.join(lowest, "a")
        narrow = paired.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b")))
        edges = saved(narrow.distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
