"""SimHash near-duplicates: 64-bit fingerprints searched with BK-trees.

Two fingerprints that differ in at most r bits agree on at least one of r + 1
bit blocks. Each fingerprint goes to one shard per block, named by the
block's value, and every shard builds a BK-tree over its fingerprints: the
children of a node are keyed by their Hamming distance to it, and a search
follows only the edges within the radius. A shard returns one link from each
fingerprint to the smallest one it reaches there, never all pairs, and the
links of all shards meet in a distributed connected-components step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import components, join_labels, read_documents, saved, unused

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints that one task compares at once; fuller shards are dealt out as pairs of chunks.
CHUNK = 1000
#: Subtrees up to this size are compared directly.
LEAF = 48


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return hashed(text.cast("binary"))


class BKTree:
    """A BK-tree over distinct uint64 fingerprints.

    A node's children are subtrees keyed by the Hamming distance of their
    members to the node's own fingerprint. ``nodes`` holds, per node, the
    position of its fingerprint, or the positions of a small subtree's
    members, and the children by distance.
    """

    def __init__(self, prints: np.ndarray, leaf: int = LEAF):
        self.prints = prints
        self.nodes: list[tuple[np.ndarray, dict[int, int]]] = [(np.arange(len(prints)), {})]
        todo = [0]
        while todo:
            members, edges = self.nodes[at := todo.pop()]
            if len(members) <= leaf:
                continue
            rest = members[1:]
            far = np.bitwise_count(prints[rest] ^ prints[members[0]])
            for d in np.unique(far).tolist():
                edges[d] = len(self.nodes)
                todo.append(len(self.nodes))
                self.nodes.append((rest[far == d], {}))
            self.nodes[at] = (members[:1], edges)

    def within(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``asked``, position in the tree) at most ``radius`` bits apart, in batches."""
        todo = [(0, np.arange(len(asked)))]
        while todo:
            at, who = todo.pop()
            members, edges = self.nodes[at]
            far = np.bitwise_count(asked[who][:, None] ^ self.prints[members][None, :])
            row, col = np.nonzero(far <= radius)
            yield who[row], members[col]
            for d, child in edges.items():
                near = np.abs(far[:, 0].astype(np.int16) - d) <= radius
                if near.any():
                    todo.append((child, who[near]))


def _shard_links(prints: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a shard, the smallest one that it reaches inside the shard.

    ``side`` is 0 for members of the tree and 1 for those asked against it;
    a shard with one side only is searched for its own members.
    """
    order = np.argsort(prints, kind="stable")
    prints, side = prints[order], side[order]
    kept, asked = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    if not len(asked):
        asked = kept
    labels = np.arange(len(prints))
    for a, b in BKTree(prints[kept]).within(prints[asked], radius) if len(kept) else ():
        labels = join_labels(labels, asked[a], kept[b])
    out = np.empty(len(prints), np.uint64)
    out[order] = prints[labels]
    return out


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group distinct fingerprints (``fp`` long) by links of at most ``max_bits`` differing bits.

    Returns (node, root) for every fingerprint that isn't its group's root;
    groups are closed under chains of links. No link is lost: a shard with
    more than ``CHUNK`` fingerprints is split into chunks, and each pair of
    chunks meets in one task.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    blocks = F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(F.shiftleft("fp", 64 - hi), 64 - hi + lo).alias("value"))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    rows = prints.select("fp", F.explode(blocks).alias("s")).select("fp", "s.block", "s.value")
    full = rows.groupBy("block", "value").count().where(F.col("count") > CHUNK).select(
        "block", "value", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("chunks", F.lit(1))).cast("int")
    cells = rows.join(full, ["block", "value"], "left").withColumn("own", own).select(
        "fp", "block", "value", "own",
        F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    cells = cells.select("fp", F.xxhash64("block", "value", low, high).alias("cell"),
                         (F.col("own") > F.col("other")).cast("int").alias("side"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def groups(held: pd.DataFrame) -> pd.DataFrame:
            fps = held["fp"].to_numpy().view(np.uint64)
            side, cell = held["side"].to_numpy(), held["cell"].to_numpy()
            cuts = np.flatnonzero(np.diff(cell)) + 1
            roots = fps.copy()
            for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
                if e - s > 1:
                    roots[s:e] = _shard_links(fps[s:e], side[s:e], max_bits)
            linked = roots != fps
            return pd.DataFrame({"a": fps[linked].view(np.int64), "b": roots[linked].view(np.int64)})

        rest = None
        for batch in filter(len, batches):
            held = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = held["cell"].to_numpy() == held["cell"].iloc[-1]
            yield groups(held[~last])
            rest = held[last]
        if rest is not None:
            yield groups(rest)

    n = max(1, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = cells.repartition(n, "cell").sortWithinPartitions("cell")
    return components(dealt.mapInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fp (long) and component_id, the smallest doc_id of the
    group. Null and empty texts have fingerprint 0 and link like any other;
    repeated rows each keep their row; an empty table gives an empty one.
    Other columns of ``docs`` are not read.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = fingerprint_groups(first.select("fp"), max_bits)
    rooted = first.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Drop all rows of ``docs`` but the one with the smallest doc_id in each near-duplicate group.

    Copies of a row, with the same doc_id and text, count as one. Rows
    without a doc_id give way to any row of their group that has one; where
    there is none, one row stays for each distinct fingerprint.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = saved(found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", "fp").count())
    kept_id, kept_fp, fp = (unused(docs, name) for name in ("kept_id", "kept_fp", "fp"))
    if kept.groupBy("doc_id").agg(F.sum("count").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        kept = kept.select(F.col("doc_id").alias(kept_id))
        same_id = docs["doc_id"].eqNullSafe(kept[kept_id])
        return docs.join(kept, same_id, "left_semi")
    kept = kept.select(F.col("doc_id").alias(kept_id), F.col("fp").alias(kept_fp))
    marked = docs.withColumn(fp, fingerprint(F.col("text"), shingle_words))
    matched = marked.join(kept, marked["doc_id"].eqNullSafe(kept[kept_id]) & (marked[fp] == kept[kept_fp]), "left_semi")
    return matched.dropDuplicates(["doc_id", fp]).drop(fp)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (hex), component_id."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
