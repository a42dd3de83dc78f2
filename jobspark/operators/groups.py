"""Company groups: registry boards that belong to one company across vendors.

Boards are linked when they share a normalised slug or a normalised
non-empty display name; groups are the connected components of those links.
Components are found by label propagation over the bipartite graph of boards
and their slug and name values: each round, every value takes the least
label of its boards and every board the least label of its values. Rounds
repeat until no label changes, and each round's labels are checkpointed to
the shared checkpoint folder so the plan never grows with the round count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobspark.functions.columns import non_empty, strip
from jobspark.operators.requests import read_sources
from jobspark.session import checkpoint_root

BOARD = ["source_type", "company_slug"]


def board_links(boards: DataFrame) -> DataFrame:
    """(node, value) pairs: each board with its slug value and its name values."""
    src = read_sources(boards)
    node = F.concat(F.col("source_type"), F.lit(":"), F.col("company_slug"))
    slug = F.concat(F.lit("slug:"), F.lower(strip("company_slug")))
    name_norm = F.lower(strip("company_name"))
    by_slug = src.select(*BOARD, node.alias("node"), slug.alias("value"))
    by_name = src.filter(non_empty(name_norm)).select(
        *BOARD, node.alias("node"), F.concat(F.lit("name:"), name_norm).alias("value")
    )
    return by_slug.unionByName(by_name).distinct()


def board_company_groups(boards: DataFrame) -> DataFrame:
    """Each registry board with its group id (least board in the group) and group size.

    Every round takes the least label over shared values, then the label of
    that label's own board, so long chains settle in few rounds.
    """
    spark = boards.sparkSession
    checkpoint_root(spark)
    links = board_links(boards).checkpoint()
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        per_value = links.join(labels, "node").groupBy("value").agg(F.min("label").alias("vlabel"))
        proposed = links.join(per_value, "value").groupBy("node").agg(F.min("vlabel").alias("proposed"))
        lower = (
            labels.join(proposed, "node", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        heads = lower.select(F.col("node").alias("label"), F.col("label").alias("head"))
        nxt = lower.join(heads, "label").select("node", F.least("label", "head").alias("label")).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = nxt
        if changed.isEmpty():
            break
    nodes = links.select(*BOARD, "node").distinct()
    grouped = nodes.join(labels, "node")
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "label").select(*BOARD, F.col("label").alias("group_id"), "group_size")
