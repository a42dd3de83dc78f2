"""Exact token counts at every prefix of a text, by dynamic programming over byte-level BPE.

Cutting the last token off an encoding leaves an encoding. So each prefix of a
word costs one token more than the shorter prefix before its last token, and
one pass over the word finds the counts of all its prefixes. Words are solved
once, in batches, and their counts added up along the text. Questions about
truncation and budgets are then sums over the stored steps.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents
from jobspark.llm.pieces import byte_table, equal_lengths

LIMIT = 512
#: How the vocabulary's library splits a text before it merges bytes.
SPACE = r"\p{White_Space}"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?!\P{{White_Space}})|{SPACE}+")
GAPS = regex.compile(rf"{SPACE}{{2,}}(?=\P{{White_Space}})")
#: Solved words that one Python worker remembers, and characters of text that it takes on at once.
REMEMBERED = 500_000
AT_ONCE = 4_000_000


class PrefixCounter:
    """Token counts of all prefixes of texts, under one byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        self.table = byte_table(definition)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.marks = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.words: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Solve words: remember how the token count changes at each of their characters, as signed bytes."""
        coded = [w.encode() for w in words]
        for members, length in equal_lengths(coded, self.table.longest):
            symbols = np.frombuffer(b"".join([coded[i] for i in members]), np.uint8).reshape(-1, length)
            _, start = self.table.split(symbols)
            counts, rows = np.zeros(start.shape, np.int64), np.arange(len(start))
            for end in range(1, length + 1):
                counts[:, end] = counts[rows, start[:, end]] + 1
            # A character ends before each byte that doesn't continue one.
            ends = np.concatenate((symbols[:, 1:] & 0xC0 != 0x80, np.ones((len(symbols), 1), bool)), axis=1)
            row, col = np.nonzero(ends)
            flat = counts[row, col + 1]
            first = np.concatenate(([True], row[1:] != row[:-1]))
            steps = (flat - np.where(first, 0, np.concatenate(([0], flat[:-1])))).astype(np.int8).tobytes()
            cuts = [*np.flatnonzero(first).tolist(), len(flat)]
            self.words.update(zip([words[i] for i in members], [steps[a:b] for a, b in zip(cuts, cuts[1:])]))

    def _split(self, text: str) -> list[str]:
        if not self.marks.search(text):
            return WORDS.findall(text)
        out, at = [], 0
        for mark in self.marks.finditer(text):
            out += [*WORDS.findall(text[at:mark.start()]), mark.group()]
            at = mark.end()
        return out + WORDS.findall(text[at:])

    def steps(self, texts: list[str]) -> list[np.ndarray]:
        """The change of the token count at each character: running sums count the tokens of every prefix.

        Each prefix counts as if the text ended there. Special tokens count
        as one from their first character on.
        """
        split = [self._split(t) for t in texts]
        gaps = [[(m.start(), m.end()) for m in GAPS.finditer(t)] for t in texts]
        needed = {w for words in split for w in words} | {t[a:b] for t, g in zip(texts, gaps) for a, b in g}
        if len(self.words) + len(needed) > REMEMBERED:
            self.words.clear()
        new = needed - self.words.keys()
        special = {w for w in new if w[0] == "<" and self.marks.fullmatch(w)}
        self.words.update((w, b"\x01" + bytes(len(w) - 1)) for w in special)
        self.learn(list(new - special))
        out = []
        for text, words, found in zip(texts, split, gaps):
            steps = np.frombuffer(bytearray(b"".join([self.words[w] for w in words])), np.int8)
            for a, b in found:
                # A text that ends behind this white space has it in one word; a longer one leaves the last to the next.
                more = sum(np.frombuffer(self.words[text[a:b]], np.int8).tolist()) - sum(steps[a:b].tolist())
                steps[b - 1] += more
                steps[b] -= more
            out.append(steps)
        return out


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_steps(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Struct column: ``steps``, the change of the token count at each character, and ``n_tokens``, their sum.

    ``tokenizer`` is the path of the vocabulary's JSON file on the driver.
    Null and empty texts have no steps and no tokens.
    """
    with open(tokenizer) as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("steps binary, n_tokens long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter, steps, held, size = _counter(definition.value), [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > AT_ONCE:
                steps += counter.steps(held)
                held, size = [], 0
        steps += counter.steps(held)
        return pd.DataFrame({"steps": [s.tobytes() for s in steps], "n_tokens": [int(s.sum(dtype=np.int64)) for s in steps]})

    return counted(text)


def _over_steps(kind: str, answer: Callable[[np.ndarray, int], int]) -> Callable[[Column, Column], Column]:
    def build(steps: Column, asked: Column) -> Column:
        @F.pandas_udf(kind)
        def answered(held: pd.Series, values: pd.Series) -> pd.Series:
            return pd.Series([answer(np.cumsum(np.frombuffer(s or b"", np.int8), dtype=np.int64), int(v))
                              for s, v in zip(held, values)], dtype="int64")

        return answered(steps, asked)

    return build


#: tokens_before(steps, characters): tokens of the prefix of so many characters.
tokens_before = _over_steps("long", lambda counts, n: counts[min(n, len(counts)) - 1] if n > 0 and len(counts) else 0)
#: characters_within(steps, budget): length of the longest prefix of at most so many tokens.
characters_within = _over_steps(
    "long", lambda counts, budget: int(fit[-1]) + 1 if len(fit := np.flatnonzero(counts <= budget)) else 0)


def token_count_report(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_documents(spark, folder).select("doc_id", "text")
    counted = docs.withColumn("counts", prefix_steps(spark, F.col("text"), path))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("counts.n_tokens").alias("n_tokens"), (F.col("counts.n_tokens") > limit).alias("over_limit"))
