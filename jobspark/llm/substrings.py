"""Remove long byte strings that occur elsewhere, by sorting sampled suffixes first.

A suffix array over a corpus is too large to build whole, and only its first
400 bytes matter here. As in difference-cover sorting, a sample of positions
is named first, such that any two equal strings hold a sampled position at the
same place; the other suffixes are then merged in by what lies between them
and the sample. Here the sample follows the text instead of fixed residues: in
each string it is the short gram with the smallest hash. That leaves one
position in a hundred or more instead of one in eleven.

1. Each text is cut into runs of starts that share a sampled gram. Runs whose
   name, the gram's hash, occurs only once can't repeat and go no further.
2. The named runs recurse on longer names: the bytes that all strings of a run
   cover. A run that occurs twice as a whole repeats at every start.
3. Where runs share a gram but differ as a whole, blocks of 16 starts are
   compared in the same two steps, first by the bytes that all their strings
   have in common (the core), then by all that they cover.
4. Only in blocks with a shared core that differ as a whole, at the edges of
   repeated passages, the remaining suffixes are merged start by start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents, stored

LENGTH = 400
#: Long enough that few grams return by chance, short enough that few positions are sampled.
GRAM = 128
#: Starts that are compared together where runs differ.
BLOCK = 16
#: Starts of a text that are hashed at once.
STRETCH = 1 << 18
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(400).integers(1, 2**63, 256).astype(np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    factors = np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64).repeat(size, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


class Hashes:
    """Hashes of any strings in ``text``, from the running sums of its bytes."""

    def __init__(self, text: bytes, most: int):
        up, self.down = _powers(most + 1)
        codes = BYTES[np.frombuffer(text, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:len(codes)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.down[start] * np.uint64(BASE)
        return out ^ (out >> np.uint64(32))


def runs(text: bytes, length: int = LENGTH) -> np.ndarray:
    """Runs of starts whose strings have their smallest gram at the same place.

    A row for each of name (the gram's hash), whole (hash of all bytes that
    the run's strings cover), at (first start), n (starts) and anchor (where
    the gram is).
    """
    gram, found = min(GRAM, length // 2), [np.empty((5, 0), np.int64)]
    width = length - gram + 1
    for base in range(0, len(text) - length + 1, STRETCH):
        part = text[base:base + STRETCH + length - 1]
        hashes, places = Hashes(part, STRETCH + length), np.arange(len(part) - gram + 1)
        grams = hashes(places, places + gram)
        low, where, size = grams, places, 1
        while size < width:
            step = min(size, width - size)
            smaller = low[step:] < low[:-step]
            low, where = np.where(smaller, low[step:], low[:-step]), np.where(smaller, where[step:], where[:-step])
            size += step
        at = np.concatenate([[0], np.flatnonzero(where[1:] != where[:-1]) + 1])
        end = np.append(at[1:], len(where))
        whole = hashes(at, end - 1 + length)
        found.append(np.stack([low[at].view(np.int64), whole.view(np.int64), at + base, end - at, where[at] + base]))
    return np.concatenate(found, axis=1)


def blocks(text: bytes, at: int, n: int, anchor: int, length: int = LENGTH) -> list[tuple[int, int, int, bytes]]:
    """The starts of a run in blocks that are laid out from its anchor: (at, shift, core, ends).

    ``core`` is the hash of the bytes that all strings of a full block have in
    common, ``shift`` the distance to it from the first start, and ``ends``
    the covered bytes before and after it. The string of start at + i is the
    core with BLOCK - 1 bytes of ``ends`` from i on around it.
    """
    first = anchor - (anchor - np.arange(at, at + n)) // BLOCK * BLOCK - BLOCK + 1
    cuts = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), n]
    low = first[cuts[:-1]]
    core = Hashes(text[at:at + n - 1 + length], STRETCH + length)(low + BLOCK - 1 - at, low + length - at).view(np.int64)
    return [(at + a, f + BLOCK - 1 - at - a, c, text[at + a:f + BLOCK - 1] + text[f + length:at + b - 1 + length])
            for a, b, f, c in zip(cuts, cuts[1:], low.tolist(), core.tolist())]


def _text_runs(docs: DataFrame, length: int) -> DataFrame:
    def table(keys: list[bytes], held: list[np.ndarray]) -> pd.DataFrame:
        rows = np.concatenate([np.empty((5, 0), np.int64), *held], axis=1)
        out = pd.DataFrame(dict(zip(["name", "whole", "at", "n", "anchor"], rows)))
        return out.assign(key=np.repeat(np.array(keys, object), [h.shape[1] for h in held]))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, held, rows = [], [], 0
            for key, text in zip(batch["key"], batch["text"]):
                if len(text) >= length:
                    keys.append(key)
                    held.append(runs(text, length))
                    rows += held[-1].shape[1]
                if rows > 200_000:
                    yield table(keys, held)
                    keys, held, rows = [], [], 0
            yield table(keys, held)

    return docs.mapInPandas(found, "key binary, name long, whole long, at int, n int, anchor int")


def _run_blocks(texts: DataFrame, length: int) -> DataFrame:
    columns = ["at", "shift", "core", "ends", "copies", "key"]

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["key"], batch["text"], batch["runs"]):
                for r in wanted:
                    rows += [(*b, r["copies"], key) for b in blocks(text, r["at"], r["n"], r["anchor"], length)]
                if len(rows) > 200_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return texts.mapInPandas(found, "key binary, at int, shift int, core long, ends binary, copies long")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings that occur elsewhere start in ``docs`` (key, text as bytes; equal texts have equal keys).

    Returns key and found, an array of (at, n): all n starts from ``at`` on.
    """
    # Each copy of a text brings its own rows, so that copies count as repeats.
    named = stored(_text_runs(docs, length))
    # A table of its own, so that the join is free to split a frequent name or to send this side to all.
    shared = stored(named.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name"))
    # Grouped by the pair as one value: rows of a frequent name are then combined before they are dealt out anew.
    kinds = stored(named.join(shared, "name", "left_semi").groupBy(F.struct("name", "whole").alias("kind")).agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "at", "n", "anchor")).alias("place")
    ).select("kind.*", "copies", "place"))
    whole_runs = named.join(kinds.where("copies > 1"), ["name", "whole"], "left_semi").select("key", "at", "n").distinct()

    # A name goes on to blocks only if one of its runs is still undecided; one run of each kind stands for all.
    undecided = kinds.where("copies = 1").select("name").distinct()
    wanted = kinds.join(undecided, "name", "left_semi").groupBy("place.key").agg(
        F.collect_list(F.struct("place.at", "place.n", "place.anchor", "copies")).alias("runs"))
    # Copies of a text become one row where they lie, before any of them is sent on.
    texts = docs.groupBy("key").agg(F.first("text").alias("text"))
    cut = stored(_run_blocks(texts.join(wanted, "key"), length).withColumn("id", F.xxhash64("core", "shift", "ends")))
    kinds = stored(cut.groupBy("id").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "at", "core", "shift", "ends")).alias("b")
    ).select("id", "copies", "b.*"))
    whole_blocks = cut.where("copies = 1").join(kinds.where("copies > 1"), "id", "left_semi").select(
        "key", "at", (F.length("ends") - (BLOCK - 2)).alias("n"))

    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
    edges = kinds.join(mixed.where("kinds > 1 and least = 1"), "core", "left_semi").select(
        "*", F.explode(F.sequence(F.lit(0), F.length("ends") - (BLOCK - 1))).alias("i"))
    around = F.substring("ends", F.col("i") + 1, F.lit(BLOCK - 1))
    merged = stored(edges.select(
        "key", (F.col("at") + F.col("i")).alias("at"), "copies",
        F.xxhash64("core", F.col("shift") - F.col("i"), around).alias("suffix")))
    equal = merged.groupBy("suffix").agg(F.sum("copies").alias("times")).where("times > 1")
    single = merged.where("copies = 1").join(equal, "suffix", "left_semi").select("key", "at", F.lit(1).alias("n"))
    places = whole_runs.unionByName(whole_blocks).unionByName(single)
    return places.groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("found"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of strings of ``length`` bytes that also start anywhere else.

    Strings are compared on the input, within a document and across all of
    them, and never across the end of one. Returns doc_id, n_bytes, n_removed,
    n_spans (longest stretches removed) and kept (binary: what is left may cut
    a character in two). Null texts count as empty, repeated rows as copies of
    each other, an empty table gives an empty one; other columns aren't read.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    found = repeated_starts(keyed.select("key", "text"), length)

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(texts, found):
            if places is None or not len(places):
                out.append((0, 0, text))
                continue
            at, n = (np.array([p[c] for p in places]) for c in ("at", "n"))
            edges = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + n - 1 + length, minlength=len(text) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    judged = keyed.join(found, "key", "left").select("doc_id", F.length("text").cast("long").alias("n_bytes"),
                                                     cut("text", "found").alias("c"))
    return judged.select("doc_id", "n_bytes", "c.n_removed", "c.n_spans", "c.kept")


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every document.

    Returns doc_id, n_bytes (before), n_removed, n_spans, kept_sha256 and text:
    what is left, with a replacement character where a cut went through one.
    """
    done = remove_repeats(read_documents(spark, folder))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
