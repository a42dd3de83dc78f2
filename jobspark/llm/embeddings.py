"""Embedding near-duplicates: an exact range join over cells around pivots.

On unit vectors a cosine of at least c is a distance of at most
r = sqrt(2 - 2c). Each vector belongs to the cell of its nearest pivot. It also
visits a neighbouring cell if a vector there can lie within r: the triangle
inequality rules that out if the cell's pivot is further away than its radius
plus r, or if the border between the two pivots is. Cells then join on their
own. A full cell is dealt out in chunks, and visitors stream past a chunk, so
neither a dense spot nor many visitors have to fit into memory.

Vectors without any structure rule out little; the join stays exact and then
costs as much as comparing all of them, spread over the cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import components, join_labels, saved, stored

MIN_COSINE = 0.9
#: Vectors in a chunk, on average, and the most pivots; a cell of more than one chunk is split.
#: Every vector is sent to about half of all chunks it can reach, so larger ones mean fewer copies.
CHUNK = 4000
MAX_PIVOTS = 256
#: Vectors that are compared with a chunk at a time, which bounds the table of their cosines.
SLICE = 500


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _usable(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector has a direction."""
    values = F.col("embedding").cast("array<double>")
    size = F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v)
    return embeddings.where(size.isNotNull() & (size > 0) & (size < float("inf")))


def _deal(vectors: DataFrame, reach: float) -> DataFrame:
    """Send each vector to its own chunk and to those that it has to visit: task, visitor, node, copies, embedding."""
    n = vectors.count()
    count = int(min(MAX_PIVOTS, max(1, n // CHUNK)))
    drawn = vectors.orderBy(F.xxhash64("embedding")).limit(count).toPandas()
    pivots = _unit(drawn["embedding"]) if n else np.zeros((1, 1))
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    @F.pandas_udf("cell int, far double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        far = np.sqrt(np.maximum(0, 2 - 2 * _unit(vectors) @ pivots.T))
        return pd.DataFrame({"cell": far.argmin(axis=1).astype(np.int32), "far": far.min(axis=1)})

    placed = stored(vectors.withColumn("at", nearest("embedding")).select("*", "at.cell", "at.far").drop("at"))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).toPandas()
    chunks, radius = np.ones(count, np.int64), np.zeros(count)
    chunks[sizes["cell"]], radius[sizes["cell"]] = -(-sizes["n"] // CHUNK), sizes["radius"]
    first = np.concatenate(([0], np.cumsum(chunks)))

    @F.pandas_udf("array<long>")
    def tasks(vectors: pd.Series, cell: pd.Series, node: pd.Series) -> pd.Series:
        squares = np.maximum(0, 2 - 2 * _unit(vectors) @ pivots.T)
        home = cell.to_numpy()
        own = squares[np.arange(len(home)), home][:, None]
        near = (squares - own <= 2 * apart[home] * reach + 1e-9) & (np.sqrt(squares) <= radius + reach + 1e-9)
        near[np.arange(len(home)), home] = True
        mine = first[home] + node.to_numpy() % chunks[home]
        out = []
        for cells, chunk in zip(near, mine):
            to = np.concatenate([np.arange(first[c], first[c + 1]) for c in np.flatnonzero(cells)])
            # Two chunks meet on one side only; which one alternates, so that all have as many visitors.
            out.append(np.concatenate(([chunk], to[np.where((to + chunk) % 2 == 1, to > chunk, to < chunk)])))
        return pd.Series(out)

    met = placed.select("node", "copies", "embedding", F.posexplode(tasks("embedding", "cell", "node")))
    return met.select(F.col("col").alias("task"), (F.col("pos") > 0).alias("visitor"), "node", "copies", "embedding")


class _Chunk:
    """The vectors of one chunk, and what has been found about them so far."""

    def __init__(self, rows: pd.DataFrame, least: float):
        self.least, self.rows, self.units = least, rows[["node", "copies"]], _unit(rows["embedding"])
        self.labels, self.links = np.arange(len(rows)), np.zeros(len(rows), np.int64)

    def _near(self, others: np.ndarray) -> np.ndarray:
        cosines = others.astype(np.float32) @ self.units.T.astype(np.float32)
        near = cosines >= self.least
        row, col = np.nonzero(np.abs(cosines - self.least) < 1e-5)
        near[row, col] = np.einsum("ij,ij->i", others[row], self.units[col]) >= self.least
        return near

    def meet_itself(self) -> None:
        """Link the chunk's own vectors."""
        copies = self.rows["copies"].to_numpy()
        for start in range(0, len(self.units), SLICE):
            near = self._near(self.units[start:start + SLICE])
            near[np.arange(len(near)), np.arange(len(near)) + start] = False
            self.links[start:start + SLICE] += near @ copies
            who, whom = np.nonzero(near)
            self.labels = join_labels(self.labels, who + start, whom)

    def meet(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the visitors ``rows``: node, its links here, and a linked node."""
        near = self._near(_unit(rows["embedding"]))
        links, first = near @ self.rows["copies"].to_numpy(), near.argmax(axis=1)
        who, whom = np.nonzero(near)
        self.labels = join_labels(self.labels, first[who], whom)
        self.links += rows["copies"].to_numpy() @ near
        found = links > 0
        return pd.DataFrame({"node": rows["node"].to_numpy()[found], "links": links[found],
                             "linked": self.rows["node"].to_numpy()[first[found]]})

    def result(self) -> pd.DataFrame:
        node = self.rows["node"].to_numpy()
        found = self.links > 0
        return pd.DataFrame({"node": node[found], "links": self.links[found], "linked": node[self.labels[found]]})


def near_vectors(embeddings: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links and groups of all rows of ``embeddings`` (vec_id, embedding) at cosine ``least`` or more.

    Returns vec_id, n_links (other rows linked directly, equal vectors
    included), component_id (the smallest vec_id reachable over links) and
    kept (whether that is the row's own). Vectors that are null or zero, or
    have null or non-finite components, link with nothing, and no vector links
    with one of another length. An empty table gives an empty one; other columns aren't read.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    same = _usable(rows).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    vectors = stored(same.withColumn("node", F.monotonically_increasing_id()))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, gathered, chunk = None, [], None

        def opened() -> _Chunk:
            made = _Chunk(pd.concat(gathered, ignore_index=True), least)
            gathered.clear()
            made.meet_itself()
            return made

        for batch in batches:
            for number, rows in batch.groupby("task", sort=True):
                if number != task:
                    if chunk or gathered:
                        yield (chunk or opened()).result()
                    task, gathered, chunk = number, [], None
                if len(members := rows[~rows["visitor"]]):
                    gathered.append(members)
                if len(visitors := rows[rows["visitor"]]) and (chunk or gathered):
                    chunk = chunk or opened()
                    for i in range(0, len(visitors), SLICE):
                        yield chunk.meet(visitors[i:i + SLICE])
        if chunk or gathered:
            yield (chunk or opened()).result()

    n = max(1, int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = embeddings.sparkSession.createDataFrame([], "node long, links long, linked long")
    for row in vectors.select(F.size("embedding").alias("length")).distinct().collect():
        equal = vectors.where(F.size("embedding") == row["length"]).select("node", "copies", "embedding")
        dealt = _deal(equal, float(np.sqrt(2 - 2 * least))).repartition(n, "task").sortWithinPartitions("task", "visitor")
        met = met.unionByName(saved(dealt.mapInPandas(join, "node long, links long, linked long")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(met.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    known = vectors.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", "lowest", "copies", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("root", "node").alias("root"))
    roots = known.groupBy("root").agg(F.min("lowest").alias("component_id"))
    known = known.join(roots, "root").select(
        F.col("embedding").alias("_same"), (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.join(known, rows["embedding"] == known["_same"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
