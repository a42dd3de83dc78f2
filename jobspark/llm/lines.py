"""Reversible line deduplication: cuckoo filters in front of exact reference counts.

The index is a table of holders, one row for each (line key, document). Its
reference counts say in how many documents a key stands and which is the
last. Adding documents adds their holders, deleting documents takes theirs
away, and the counts follow, so a deletion brings back whatever lines its
documents had pushed out. Keys that repeat often enough are also put into
cuckoo filters, one per shard of the key space. Documents ask the filters
first; only lines that may repeat are looked up in the exact counts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents, saved, unused

MIN_CODE_POINTS = 20
MIN_DOCUMENTS = 3
SPACE = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keys that one filter holds on average, and the bytes of all filters that may be sent to every task.
KEYS_PER_FILTER = 50_000
MAX_FILTER_BYTES = 64 << 20
SLOTS = 4


def _digest(line: bytes) -> bytes:
    return hashlib.md5(line.strip(b"\t\n\x0b\x0c\r ").lower(), usedforsecurity=False).digest()


def line_holders(docs: DataFrame, min_code_points: int = MIN_CODE_POINTS) -> DataFrame:
    """The index rows of ``docs`` (doc_id, text): one (key, doc_id) for each different long line of a document.

    A key is the 128-bit hash of the line without white space at its ends and
    with A-Z in lower case.
    """
    line = F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line")
    plain = F.translate(F.btrim(F.col("line"), F.lit(SPACE)), UPPER, LOWER)
    lines = docs.select("doc_id", line).select("doc_id", plain.alias("line"))
    return lines.where(F.length("line") >= min_code_points).select(
        F.unhex(F.md5("line")).alias("key"), "doc_id").distinct()


def add_documents(holders: DataFrame, docs: DataFrame, min_code_points: int = MIN_CODE_POINTS) -> DataFrame:
    """The index after ``docs`` were added; documents that it held already change nothing."""
    return holders.unionByName(line_holders(docs, min_code_points)).distinct()


def remove_documents(holders: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The index after the documents named in ``doc_ids`` (doc_id) were deleted."""
    return holders.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("key", "doc_id")


def reference_counts(holders: DataFrame) -> DataFrame:
    """Exact counts of the index: key, n_docs, and last_doc, the largest doc_id that holds the key."""
    return holders.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


class CuckooFilter:
    """A set of 128-bit keys kept as 16-bit tags, four to a bucket, each in one of its two buckets.

    It answers "absent" only for keys that were never inserted, and tags can
    be deleted again. ``table`` has a row for each bucket; 0 marks a free slot.
    """

    def __init__(self, capacity: int = 0, table: np.ndarray | None = None):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / (0.85 * SLOTS)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tags and first buckets of keys given as rows of two uint64."""
        tags = (keys[:, 0] >> np.uint64(48)).astype(np.uint16)
        return np.where(tags == 0, 1, tags).astype(np.uint16), (keys[:, 1] & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return bucket ^ (tags.astype(np.int64) * 0x5BD1E995 >> 7 & (len(self.table) - 1))

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the table is too full, which leaves it unusable."""
        tags, bucket = self._places(keys)
        turn = 0
        while len(tags):
            turn += 1
            if turn > 500:
                return False
            order = np.argsort(bucket, kind="stable")
            tags, bucket = tags[order], bucket[order]
            first = np.concatenate(([True], bucket[1:] != bucket[:-1]))
            now, where = tags[first], bucket[first]
            free = self.table[where] == 0
            room = free.any(axis=1)
            slot = np.where(room, free.argmax(axis=1), (where + turn) % SLOTS)
            pushed = self.table[where, slot]
            self.table[where, slot] = now
            out = ~room
            # One tag enters a bucket in each turn; what it pushes out, and the rest, go to their other bucket.
            later, later_at = tags[~first], bucket[~first]
            tags = np.concatenate((pushed[out], later))
            bucket = np.concatenate((self._other(where[out], pushed[out]), self._other(later_at, later)))
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, bucket = self._places(keys)
        return ((self.table[bucket] == tags[:, None]) | (self.table[self._other(bucket, tags)] == tags[:, None])).any(axis=1)

    def delete(self, keys: np.ndarray) -> None:
        """Take out one tag for each key; only keys that were inserted may be deleted."""
        for tag, at, other in zip(*(places := self._places(keys)), self._other(places[1], places[0])):
            for b in (at, other):
                if len(slot := np.flatnonzero(self.table[b] == tag)):
                    self.table[b, slot[0]] = 0
                    break


def _as_pairs(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u8").astype(np.uint64).reshape(-1, 2)


def shard_filters(keys: DataFrame, shards: int) -> DataFrame:
    """A cuckoo filter for each shard of ``keys`` (key binary): shard, bytes of its table."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, room = _as_pairs(rows["key"].tolist()), len(rows)
        while not (made := CuckooFilter(room)).insert(pairs):
            room *= 2
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "tags": [made.table.tobytes()]})

    sharded = keys.select(F.pmod(F.hash("key"), F.lit(shards)).alias("shard"), "key")
    return sharded.groupBy("shard").applyInPandas(build, "shard int, tags binary")


def _may_repeat(spark: SparkSession, repeated: DataFrame) -> Column | None:
    """A test of holders' keys against the filters of ``repeated``, or None if those are too large to send out."""
    n = repeated.count()
    if 8 * n > MAX_FILTER_BYTES:
        return None
    shards = n // KEYS_PER_FILTER + 1
    sent = spark.sparkContext.broadcast({r["shard"]: bytes(r["tags"]) for r in shard_filters(repeated, shards).collect()})

    @F.pandas_udf("boolean")
    def asked(shard: pd.Series, key: pd.Series) -> pd.Series:
        found, which = np.zeros(len(key), bool), shard.to_numpy()
        pairs = _as_pairs(key.tolist())
        for s in np.unique(which):
            if tags := sent.value.get(int(s)):
                table = np.frombuffer(tags, np.uint16).reshape(-1, SLOTS)
                found[which == s] = CuckooFilter(table=table).contains(pairs[which == s])
        return pd.Series(found)

    return asked(F.pmod(F.hash("key"), F.lit(shards)), F.col("key"))


def lines_to_drop(holders: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """For each document the keys of its lines that must go: doc_id, keys (array of binary).

    A key found in ``min_docs`` documents or more stays only in the one with
    the largest doc_id.
    """
    repeated = saved(reference_counts(holders).where(F.col("n_docs") >= min_docs))
    asked = _may_repeat(holders.sparkSession, repeated.select("key"))
    likely = holders if asked is None else holders.where(asked)
    gone = likely.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    return gone.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, min_code_points: int = MIN_CODE_POINTS,
                        min_docs: int = MIN_DOCUMENTS, holders: DataFrame | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus _n_lines and _n_dropped, which replace columns of that name.

    ``holders`` is the index to judge by; without one, ``docs`` are judged
    among themselves. All other lines stay as they are, joined by \\n. A null
    text stays null and counts as one empty line. Rows that share a doc_id are
    one document; rows without one are one too, which never is the last.
    """
    if holders is None:
        holders = saved(line_holders(docs, min_code_points))
    docs = docs.drop("_n_lines", "_n_dropped")
    drop_id, drop_keys, cut = (unused(docs, name) for name in ("drop_id", "drop_keys", "cut"))
    drops = lines_to_drop(holders, min_docs).select(F.col("doc_id").alias(drop_id), F.col("keys").alias(drop_keys))

    @F.pandas_udf("text string, dropped long")
    def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        out, dropped = [], []
        for text, gone in zip(texts, keys):
            if text is None or gone is None:
                out.append(None)
                dropped.append(0)
                continue
            gone, lines = set(map(bytes, gone)), text.split(b"\n")
            # Shorter lines have no key in the index, so none of them can match.
            kept = [line for line in lines if _digest(line) not in gone]
            out.append(b"\n".join(kept).decode())
            dropped.append(len(lines) - len(kept))
        return pd.DataFrame({"text": pd.Series(out, dtype=object), "dropped": dropped})

    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops[drop_id]), "left")
    judged = joined.withColumn(cut, without(
        F.when(F.col(drop_keys).isNotNull(), F.col("text").cast("binary")), F.col(drop_keys)))
    n_lines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    others = [F.col(c) for c in docs.columns if c != "text"]
    result = judged.select(
        *others, F.when(F.col(drop_keys).isNull(), F.col("text")).otherwise(F.col(f"{cut}.text")).alias("text"),
        F.coalesce(n_lines, F.lit(1)).cast("long").alias("_n_lines"), F.col(f"{cut}.dropped").alias("_n_dropped"))
    return result.select(*docs.columns, "_n_lines", "_n_dropped")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of every document: doc_id, n_lines, n_dropped, kept_sha256."""
    kept = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("kept_sha256"))
