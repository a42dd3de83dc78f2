"""Best-fit packing of tokenised documents into sequences, by a grouping genetic algorithm.

An individual is a way to put a block of pieces into sequences, and its genes
are whole sequences. Crossover injects well-filled sequences of one parent
into the other, takes out the sequences that now hold a piece twice, and puts
their displaced pieces back by best fit. Each block evolves on several islands
at once; between rounds the best individual of each island migrates to the
next one. Blocks are independent tasks of bounded size, and the pieces of
sequences that a block could not fill are packed again together.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobspark.llm.common import read_documents, saved, stored
from jobspark.llm.pieces import byte_letters

LENGTH = 4096
SEPARATOR = 1
#: Pieces in a block on average, islands for each block, and rounds between which the best migrate.
BLOCK = 4000
ISLANDS = 2
ROUNDS = 2
GENERATIONS = 12
PARENTS = 4
#: Chunks of text whose ids one Python worker remembers, and the bytes of text that it takes on at once.
REMEMBERED = 600_000
AT_ONCE = 4_000_000


#: Latin letters that keep their number and kind in lower case; a run of them is one word to the vocabulary.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")


class _Words:
    """Ids of words of letters, for a BPE vocabulary that marks the ends of words; many are merged in one call."""

    def __init__(self, definition: str):
        model, letters = json.loads(definition)["model"], byte_letters()
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        # The mark becomes a space. Letters that end a word are one symbol from the start, so they are made first.
        made = [*letters, *(c + end for c in letters if letters[c] != 32)]
        made += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        written = [bytes(letters[c] for c in t.removesuffix(end)) + b" " * t.endswith(end) for t in made]
        self.ids = np.array([vocab[t] for t in made], "<u4")
        self.ends = np.array([t.endswith(end) for t in made])
        self.merge = tiktoken.Encoding("words", pat_str="[^ ]+ ", special_tokens={},
                                       mergeable_ranks={w: i for i, w in enumerate(written)})

    def __call__(self, words: list[str]) -> list[bytes]:
        """Ids of ``words``, which must be in lower case."""
        found = np.array(self.merge.encode_ordinary(" ".join([*words, ""])), np.int64)
        ids, cuts = self.ids[found].tobytes(), (4 * np.flatnonzero(self.ends[found]) + 4).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]


class _Ids:
    """Token ids of texts, looked up by their parts between ASCII white space.

    The vocabulary never joins anything across white space, so each different
    part has to be encoded only once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        ends = json.loads(definition)["model"].get("end_of_word_suffix")
        lowers = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str("ÀB") == "àb"
        self.words = _Words(definition) if ends and lowers else None
        # These always get ids of their own, behind those of the word before them.
        self.marks = dict(zip(("", ".", ","), self._encoded(["", ".", ","])))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        parts = [t.split() for t in texts]
        needed = set().union(*parts)
        if len(self.known) + len(needed) > REMEMBERED:
            # What these texts have too is frequent, so it stays.
            self.known = {p: self.known[p] for p in needed & self.known.keys()}
        self._learn(needed - self.known.keys())
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def _learn(self, parts: set[bytes]) -> None:
        others, plain, marks = [], [], []
        for part in parts:
            text = part.decode()
            if self.words and (word := LETTERS.match(text)) and text[word.end():] in self.marks:
                plain.append(word.group())
                marks.append(text[word.end():])
            else:
                others.append(text)
        for word, mark, ids in zip(plain, marks, self.words([w.lower() for w in plain]) if plain else ()):
            self.known[(word + mark).encode()] = ids + self.marks[mark]
        for some in (others[i:i + 50_000] for i in range(0, len(others), 50_000)):
            self.known.update(zip([t.encode() for t in some], self._encoded(some)))

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _ids(definition: str) -> _Ids:
    return _Ids(definition)


def pieces_of(spark: SparkSession, text: Column, tokenizer: str, length: int = LENGTH) -> Column:
    """Array column: a text's ids and a separator, cut into pieces of ``length`` tokens; the last may be shorter.

    Each piece is a struct of piece (from 0), start, length and ids_crc32, over
    its ids as little-endian unsigned 32-bit numbers. ``tokenizer`` is the path of the
    vocabulary's JSON file on the driver; it must not join tokens across white
    space. A null text counts as empty.
    """
    with open(tokenizer) as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode, out, held, size = _ids(definition.value), [], [], 0

        def flush() -> None:
            for ids in encode(held):
                ids += np.uint32(SEPARATOR).astype("<u4").tobytes()
                parts = [ids[i:i + 4 * length] for i in range(0, len(ids), 4 * length)]
                out.append([{"piece": k, "start": k * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                            for k, p in enumerate(parts)])
            held.clear()

        for text in texts:
            held.append(text or b"")
            size += len(held[-1])
            if size > AT_ONCE:
                flush()
                size = 0
        flush()
        return pd.Series(out)

    return cut(text.cast("binary"))


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, space: dict[int, int], room: int) -> None:
    """Put ``items``, longest first, each into the fullest bin of ``space`` (free room by bin) that holds it."""
    free = sorted((left, b) for b, left in space.items() if left)
    new = max(space, default=-1) + 1
    for item in items[np.argsort(-sizes[items], kind="stable")].tolist():
        size = int(sizes[item])
        at = bisect_left(free, (size, -1))
        left, b = free.pop(at) if at < len(free) else (room, new)
        new += b == new
        bins[item] = b
        if left > size:
            insort(free, (left - size, b))


def _quality(sizes: np.ndarray, bins: np.ndarray, room: int) -> tuple[int, float]:
    """Number of bins, then how unevenly they are filled: full ones leave room elsewhere. Less is better."""
    filled = np.bincount(bins, sizes)
    return int((filled > 0).sum()), -float((filled / room) @ (filled / room))


def cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, room: int, draw: np.random.Generator) -> np.ndarray:
    """A child of ``one`` that takes over half of the well-filled bins of ``other``."""
    filled = np.bincount(other, sizes)
    good = np.flatnonzero(filled >= 0.98 * room)
    good = good if len(good) else np.flatnonzero(filled == filled.max())
    injected = np.isin(other, draw.choice(good, (len(good) + 1) // 2, replace=False))
    broken = np.isin(one, one[injected])
    child = np.where(broken, -1, one)
    child[injected] = other[injected] + one.max() + 1
    _, tidy = np.unique(child, return_inverse=True)
    displaced = np.flatnonzero(broken & ~injected)
    child = tidy - int((child < 0).any())
    placed = child >= 0
    filled = np.bincount(child[placed], sizes[placed]).astype(int)
    best_fit(sizes, displaced, child, dict(enumerate((room - filled).tolist())), room)
    return child


def evolve(sizes: np.ndarray, parents: list[np.ndarray], room: int, seed: int) -> np.ndarray:
    """The best way found to put ``sizes`` into bins; it stops at the least number that could do."""
    draw, least = np.random.default_rng(seed), -(-int(sizes.sum()) // room)
    people = list(parents)
    while len(people) < PARENTS:
        bins, space = np.full(len(sizes), -1), {}
        if people:
            # Another start: some pieces go first, in any order, as far as bins hold them.
            some = draw.permutation(len(sizes))[:len(sizes) // 3]
            ends = np.cumsum(sizes[some])
            bins[some] = ends // room
            over = np.bincount(bins[some], sizes[some]) > room
            bins[some[over[bins[some]]]] = -1
            held = bins >= 0
            filled = np.bincount(bins[held], sizes[held]).astype(int)
            space = dict(enumerate((room - filled).tolist()))
        best_fit(sizes, np.flatnonzero(bins < 0), bins, space, room)
        people.append(bins)
        if _quality(sizes, bins, room)[0] == least:
            return bins
    rank = lambda bins: _quality(sizes, bins, room)
    for _ in range(GENERATIONS):
        people.sort(key=rank)
        if rank(people[0])[0] == least:
            break
        one, other = draw.choice(PARENTS, 2, replace=False)
        people[-1] = min(cross(sizes, people[one], people[other], room, draw), people[-1], key=rank)
    return min(people, key=rank)


def _pack(pieces: DataFrame, room: int, number: int) -> DataFrame:
    """Pack ``pieces`` (row, length) in blocks: row, length, sequence_id, filled."""
    blocks = max(1, round(pieces.count() / BLOCK))
    block = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(blocks)).cast("long")
    start = pieces.select("row", "length", block.alias("block"))
    people = start.select("*", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
                          F.lit(-1).alias("born"), F.lit(0).cast("long").alias("bin"))

    def step(rows: pd.DataFrame) -> pd.DataFrame:
        born = [part.sort_values("row") for _, part in rows.groupby("born")]
        mine, island = born[0], int(rows["island"].iloc[0])
        parents = [p["bin"].to_numpy() for p in born if p["born"].iloc[0] >= 0]
        block_id = int(mine["block"].iloc[0])
        return mine.assign(bin=evolve(mine["length"].to_numpy(), parents, room, block_id * ISLANDS + island), born=island)

    columns = "row long, length long, block long, island int, born int, bin long"
    for turn in range(ROUNDS):
        if turn:
            moved = people.withColumn("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int"))
            people = people.unionByName(moved)
        people = saved(people.groupBy("block", "island").applyInPandas(step, columns))

    fills = people.groupBy("block", "island", "bin").agg(F.sum("length").alias("filled"))
    marks = fills.groupBy("block", "island").agg(F.count("*").alias("bins"))
    best = marks.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best")).select(
        "block", F.col("best.island").alias("island"))
    sequence = F.lit(number << 60) + F.shiftleft(F.col("block"), 24) + F.col("bin")
    return people.join(best, ["block", "island"]).join(fills, ["block", "island", "bin"]).select(
        "row", "length", sequence.alias("sequence_id"), "filled")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, its gapless place in the sequence. Documents
    longer than a sequence are cut, others stay whole. Null and empty texts
    are one separator long, repeated rows are packed each, an empty table
    gives an empty one, and other columns are not read.
    """
    found = F.explode(pieces_of(docs.sparkSession, F.col("text"), tokenizer, length)).alias("p")
    pieces = stored(docs.select("doc_id", found).select("doc_id", "p.*").withColumn("row", F.monotonically_increasing_id()))
    full = F.col("length") == length
    parts = pieces.where(~full).select("row", "length")
    packed = saved(_pack(parts, length, 1))
    loose = packed.where(F.col("filled") < 0.98 * length)
    again = _pack(loose.select("row", "length"), length, 2)
    together = saved(packed.where(F.col("filled") >= 0.98 * length).unionByName(again).select(
        "row", "length", "sequence_id").unionByName(
        pieces.where(full).select("row", "length", (-F.col("row") - 1).alias("sequence_id"))))

    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    places = together.select("row", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(places, "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packing_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed; ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, folder), path)
