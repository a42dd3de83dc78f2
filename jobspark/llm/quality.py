"""Quality rules: a few hard limits, then boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and kept as
flat numpy arrays, one node after another, so that a whole batch of documents
walks down all trees together. Chosen statistics are monotonic: more repeated
words or symbols never make a document look better.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Labelled documents that the trees are fitted on, at most.
SAMPLE = 8000
#: Documents are kept from this chance of good quality on.
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics of the trees, with 1 where more may only raise the chance of good quality and -1 where it may only lower it.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "short_words": 0, "capitals": 0, "digits": 0, "stops_per_word": 0, "common_word": 0,
}
SYMBOLS = b"#*$%&|<>"
OTHERS = bytes(sorted(set(range(256)) - set(SYMBOLS)))
CAPITALS = bytes(sorted(set(range(256)) - set(range(65, 91))))
DIGITS = bytes(sorted(set(range(256)) - set(range(48, 58))))
STOPS = bytes(sorted(set(range(256)) - set(b".!?")))
CONTINUING = bytes(range(0x80, 0xC0))
SPACE = b"\t\n\x0b\x0c\r "


def statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts and the tree statistics of one UTF-8 text; a null text has no words."""
    text = text or b""
    words = text.split()
    n = len(words)
    chars = len(text.translate(None, SPACE + CONTINUING))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    number: dict[bytes, int] = {}
    if n:
        codes = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if n >= 4:
        # Two words side by side get one number, then that and the third word.
        _, pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)
        _, triple, times = np.unique(pairs[:-1] * len(number) + codes[2:], return_inverse=True, return_counts=True)
        again = times[triple] > 1
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[k:n - 2 + k] |= again
        repeated = int(covered.sum())
    counts = [n, chars, len(text.translate(None, OTHERS)), len(lines) - len(set(lines)), repeated]
    each, size = max(n, 1), max(len(text), 1)
    return counts, [
        np.log1p(n), chars / each, counts[2] / each, counts[3] / max(len(lines), 1), repeated / each,
        len(number) / each ** 0.8, sum(len(w) < 4 for w in number) / max(len(number), 1),
        len(text.translate(None, CAPITALS)) / size, len(text.translate(None, DIGITS)) / size,
        len(text.translate(None, STOPS)) / each, float(np.bincount(codes).max() / each) if n else 0.0,
    ]


@dataclass
class Trees:
    """Boosted trees in flat arrays: node i splits on ``feature[i]`` at ``limit[i]``; its children follow at ``child[i]``.

    A leaf has itself as child and ``limit`` infinity, so every document can
    take the same number of steps. ``roots`` are the first nodes of the trees.
    """

    depth: int
    base: float = 0.0
    feature: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    limit: np.ndarray = field(default_factory=lambda: np.zeros(0))
    child: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    value: np.ndarray = field(default_factory=lambda: np.zeros(0))
    roots: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Chance of good quality for the rows of statistics ``x``."""
        at, rows = np.tile(self.roots, (len(x), 1)), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = self.child[at] + (x[rows, self.feature[at]] > self.limit[at])
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(axis=1)))


def fit(x: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 80, depth: int = 4,
        rate: float = 0.15, bins: int = 48, smallest: int = 20, ridge: float = 1.0) -> Trees:
    """Boost trees on rows ``x`` labelled ``good`` (0 or 1), under logistic loss.

    A split on a feature with a direction must order its two sides that way,
    and the values below it stay on their side of the middle, so the whole
    model follows the direction. With one class, or no rows, there are no
    trees and every document gets the share of good ones, or 1 without any.
    """
    model = Trees(depth)
    share = good.mean() if len(good) else 1.0
    model.base = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    if not 0 < share < 1:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    score = np.full(len(x), model.base)
    feature, limit, child, value, roots = [], [], [], [], []

    def node() -> int:
        feature.append(0), limit.append(np.inf), child.append(len(child)), value.append(0.0)
        return len(child) - 1

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = good - chance, chance * (1 - chance)
        roots.append(node())
        todo = [(roots[-1], np.arange(len(x)), 0, -np.inf, np.inf)]
        while todo:
            at, rows, level, low, high = todo.pop()
            weight = lambda g, h: np.clip(g / (h + ridge), low, high)
            gain = lambda g, h, w: g * w - (h + ridge) * w * w / 2
            g, h = slope[rows].sum(), curve[rows].sum()
            value[at] = rate * float(weight(g, h))
            score[rows] += value[at]
            best = (1e-6, None)
            for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * smallest else ():
                held, size = binned[rows, f], len(edges[f]) + 1
                gl = np.cumsum(np.bincount(held, slope[rows], size))[:-1]
                hl = np.cumsum(np.bincount(held, curve[rows], size))[:-1]
                nl = np.cumsum(np.bincount(held, minlength=size))[:-1]
                wl, wr = weight(gl, hl), weight(g - gl, h - hl)
                gains = gain(gl, hl, wl) + gain(g - gl, h - hl, wr) - gain(g, h, weight(g, h))
                gains[(nl < smallest) | (len(rows) - nl < smallest) | ((wr - wl) * directions[f] < 0)] = -np.inf
                if len(gains) and gains.max() > best[0]:
                    k = int(gains.argmax())
                    best = (gains[k], (f, k, float(wl[k] + wr[k]) / 2))
            if best[1]:
                f, k, middle = best[1]
                score[rows] -= value[at]
                feature[at], limit[at], child[at] = f, edges[f][k], len(child)
                sides = [(low, high), (low, high)]
                if directions[f]:
                    sides = [(low, middle), (middle, high)][::directions[f]]
                for side, (lo, hi) in zip((binned[rows, f] <= k, binned[rows, f] > k), sides):
                    todo.append((node(), rows[side], level + 1, lo, hi))
    model.feature, model.limit, model.child = np.array(feature), np.array(limit), np.array(child)
    model.value, model.roots = np.array(value), np.array(roots)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit the trees on ``labels`` (doc_id, quality: 1 for good), for documents of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents are used, chosen by a hash of their id, so
    the same ones each time. Labels without a quality, and labels of documents
    that aren't there, are left out.
    """
    rated = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("_id"), "quality").dropDuplicates(["_id"])
    chosen = rated.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    # Where ids repeat, more documents than labels meet here.
    measured = rows.select("_id", "quality", tree_statistics(F.col("text")).alias("x"))
    shown = measured.orderBy(F.xxhash64("_id"), "_id", "x").limit(sample).toPandas()
    x = np.array(shown["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, shown["quality"].to_numpy(float), list(FEATURES.values()))


def tree_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t)[1] for t in texts])

    return measured(text.cast("binary"))


def judge(spark: SparkSession, text: Column, trees: Trees, keep_from: float = KEEP_FROM) -> Column:
    """Struct column: the counts of a text, ``base_failed``, ``chance`` and ``kept``.

    Texts of fewer than 50 words, or with more than half their words in
    three-word passages that return in the text, fail at once; the trees
    decide on the others.
    """
    sent = spark.sparkContext.broadcast(trees)
    kinds = ", ".join(f"{c} long" for c in COUNTS)

    @F.pandas_udf(f"{kinds}, base_failed boolean, chance double, kept boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        found = [statistics(t) for t in texts]
        out = pd.DataFrame([c for c, _ in found], columns=COUNTS, dtype="int64")
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        out["chance"] = sent.value.chance(np.array([x for _, x in found]).reshape(-1, len(FEATURES)))
        out["kept"] = ~out["base_failed"] & (out["chance"] >= keep_from)
        return out

    return judged(text.cast("binary"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, unchanged.

    Each row is judged by its own text: null and empty texts go, repeated
    rows share their fate, an empty table stays empty.
    """
    trees = fit_on_labels(docs, labels)
    return docs.where(judge(docs.sparkSession, F.col("text"), trees)["kept"])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, by rules and trees fitted on the ``labels`` table."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    trees = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = docs.select("doc_id", judge(spark, F.col("text"), trees).alias("v"))
    return judged.select("doc_id", *[f"v.{c}" for c in COUNTS], "v.base_failed", "v.kept", "v.chance")
