"""Toxicity by multiple-instance learning: a document is toxic if one of its sentences is.

Labels mark whole documents. Each sentence gets a logistic score of its own,
and the scores combine by noisy-or: a document is clean only if all of its
sentences are. Fitting that product to the documents' labels teaches the score
of single sentences, which then names the offending ones.

A sentence is the set of its words and of their first letters, three to six,
so that one stem stands for all its endings. Both are hashed, and only those
that tell the labels apart take part in the fit.
"""

from __future__ import annotations

import re
import zlib
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents

#: Labelled documents that the fit may see, and the most characters that one of them may have.
SAMPLE = 8000
LONGEST = 20_000
#: Hashed features, and how many of them the model may use.
BUCKETS = 1 << 22
FEATURES = 2000
#: A sentence counts as offending from this score on.
OFFENDING = 0.5
#: Words that one Python worker remembers.
REMEMBERED = 400_000

SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
WORD = re.compile(r"[^\W_]+")


def word_features(word: str) -> list[int]:
    """Buckets of the words in a piece of text without white space, and of their stems."""
    found = set()
    for part in WORD.findall(word.lower()):
        found.update(zlib.crc32(part[:n].encode()) % BUCKETS for n in range(3, min(len(part), 6) + 1))
        found.add(zlib.crc32(b"=" + part.encode()) % BUCKETS)
    return list(found)


class ToxicityModel:
    """Weights of the features that matter, and the score of a sentence without any, both as log odds."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.weights = dict(zip(buckets.tolist(), weights.tolist()))
        self.bias = bias
        self.words: dict[str, float] = {}

    def sentences(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Start and end of each sentence that has a word, in code points, and the log odds that it is toxic."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        spans, odds, known = [], [], self.words
        for found in SENTENCE.finditer(text):
            words = set(found.group().split())
            if not words:
                continue
            total = self.bias
            for word in words:
                weight = known.get(word)
                if weight is None:
                    weight = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
                total += weight
            spans.append(found.span())
            odds.append(total)
        return spans, np.array(odds, float)


def noisy_or(odds: np.ndarray) -> float:
    """Chance that at least one of the sentences with these log odds is toxic."""
    return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text, sentence by sentence, and how many each sentence has."""
    features, lengths = [], []
    for found in SENTENCE.finditer(text):
        if words := found.group().split():
            held = {f for word in words for f in word_features(word)}
            features += held
            lengths.append(len(held))
    return np.array(features, np.int32), np.array(lengths, np.int32)


def _telling(toxic: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], share: float) -> np.ndarray:
    """Features that stand in toxic documents clearly more, or less, often than chance has it."""
    seen, hits = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for is_toxic, (features, _) in zip(toxic, bags):
        once = np.unique(features)
        seen[once] += 1
        hits[once] += is_toxic
    often = np.flatnonzero(seen >= 3)
    seen, hits = seen[often], hits[often]
    surprise = np.abs(hits - share * seen) / np.sqrt(share * (1 - share) * seen)
    order = np.argsort(-surprise, kind="stable")[:FEATURES]
    return np.sort(often[order[surprise[order] > 3]])


def fit(toxic: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], steps: int = 200,
        rate: float = 0.1, ridge: float = 0.1) -> ToxicityModel:
    """Fit sentence scores to the labels of whole documents, given as their ``bag`` each.

    Gradient steps with momentum on the log loss of the noisy-or. Without any
    toxic document nothing can be learnt, and every sentence is clean.
    """
    toxic = toxic.astype(bool)
    if not toxic.any():
        return ToxicityModel(np.zeros(0, int), np.zeros(0), -50.0)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    chosen = _telling(toxic, bags, share)
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    of_doc = np.repeat(np.arange(len(bags)), [len(n) for _, n in bags])
    lengths = np.concatenate([n for _, n in bags])
    row, col, at = [], [], 0
    for features, sizes in bags:
        used = np.flatnonzero(place[features] >= 0)
        row.append(at + np.searchsorted(np.cumsum(sizes), used, side="right"))
        col.append(place[features[used]])
        at += len(sizes)
    row, col = np.concatenate(row), np.concatenate(col)
    # The last weight is the bias; it starts where sentences without telling words give the share of toxic documents.
    weights = np.append(np.zeros(len(chosen)), np.log(share * len(bags) / max(1, len(lengths))))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(row, weights[col], len(lengths))
        clean = np.bincount(of_doc, np.logaddexp(0, odds), len(bags))
        slope = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
        change = slope[of_doc] / (1 + np.exp(-np.clip(odds, -500, 500)))
        gradient = np.append(np.bincount(col, change[row], len(chosen)) + ridge * weights[:-1], change.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic: 1 for toxic), for documents of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents of up to ``LONGEST`` characters are
    used, chosen by a hash of their id, so the same ones each time. Labels
    without a value, and those of documents that aren't there, are left out.
    """
    rated = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").alias("_id"), "toxic").dropDuplicates(["_id"])
    short = docs.select("doc_id", "text").where(F.length("text") <= LONGEST)
    order = [F.xxhash64("_id"), F.col("_id")]
    there = short.select("doc_id").join(rated, F.col("doc_id") == F.col("_id")).orderBy(*order).limit(sample)
    chosen = F.broadcast(there.select("_id", "toxic").distinct())

    @F.pandas_udf("features binary, lengths binary")
    def bags(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[held.tobytes() for held in bag(t)] for t in texts], columns=["features", "lengths"])

    rows = short.join(chosen, F.col("doc_id") == F.col("_id")).select("_id", "toxic", bags("text").alias("bag"))
    shown = rows.orderBy(*order, "bag").limit(sample).select("toxic", "bag.*").toPandas()
    numbers = [[np.frombuffer(held, np.int32) for held in shown[c]] for c in ("features", "lengths")]
    return fit(shown["toxic"].to_numpy() > 0, list(zip(*numbers)))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel, offending: float = OFFENDING) -> Column:
    """Struct column: ``score`` of a whole text, and its ``sentences`` that score ``offending`` or more.

    Each of those has its start and end, in characters from 0, and its own
    score. Null, empty and blank texts have no sentences and score 0.
    """
    sent = spark.sparkContext.broadcast(model)
    least = float(np.log(offending / (1 - offending)))

    @F.pandas_udf("score double, sentences array<struct<start int, end int, score double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            spans, odds = sent.value.sentences(text or "")
            worst = np.flatnonzero(odds >= least).tolist()
            out.append((noisy_or(odds), [(*spans[i], float(1 / (1 + np.exp(-odds[i])))) for i in worst]))
        return pd.DataFrame(out, columns=["score", "sentences"])

    return judged(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted, and how many sentences offend.

    A fifth of the ids, by their checksum, is held out: their labels are never
    learnt from, so that they can measure the model.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("t"))
    return judged.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("t.sentences").cast("long").alias("n_offending"))
