"""Alignment of two tokenizers over the bytes of a text, by products of sparse matrices.

One row for each token and one column for each byte it covers: the product of
two such matrices, one tokenizer's times the other's transposed, counts the
bytes that each pair of tokens shares. Pairs that also end together cut the
text into groups, the smallest stretches that both tokenizers can agree on.
The product of the token-by-group matrices links all tokens of a group.

Matrices are kept as compressed rows, and products add up whole rows of the
right one (Gustavson), for many texts side by side.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobspark.llm.common import read_documents, saved, stored
from jobspark.llm.pieces import byte_pieces

#: How the byte-level vocabulary splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text that a Python worker takes on at once, and products that it adds up at once.
AT_ONCE = 500_000
TERMS = 4_000_000
#: Frequent pairs of token ids whose counts are sent to all executors; the counts of all others are joined.
FREQUENT = 1_000_000
#: Links in one row of an intermediate table, so that batches of rows stay small however long the texts are.
LINKS = 500


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has them in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of left times right, in blocks of whole rows.

    Each row is the sum of the rows of ``right`` that its ones point to.
    """
    sizes = np.diff(right.starts)[left.columns]
    done = np.concatenate(([0], np.cumsum(sizes)))[left.starts]
    at = 0
    while at < len(done) - 1:
        end = max(at + 1, int(np.searchsorted(done, done[at] + TERMS, side="right")) - 1)
        ones = slice(left.starts[at], left.starts[end])
        row = np.repeat(np.repeat(np.arange(at, end), np.diff(left.starts[at:end + 1])), sizes[ones])
        first = right.starts[left.columns[ones]]
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes[ones]) - sizes[ones], sizes[ones])
        column = right.columns[np.repeat(first, sizes[ones]) + inside]
        step = np.diff(column)
        if ((step < 0) & (np.diff(row) == 0)).any():
            order = np.lexsort((column, row))
            row, column = row[order], column[order]
            step = np.diff(column)
        new = np.flatnonzero(np.concatenate(([True] * (len(row) > 0), (step != 0) | (np.diff(row) != 0))))
        yield row[new], column[new], np.diff(np.append(new, len(row)))
        at = end


class Alignment:
    """Tokens of several texts by two tokenizers: ids and bytes of each, all texts in a row.

    Both sides must cover the same bytes, text by text.
    """

    def __init__(self, a: np.ndarray, a_bytes: np.ndarray, b: np.ndarray, b_bytes: np.ndarray):
        self.a, self.b = a, b
        self.a_ends, self.b_ends = np.cumsum(a_bytes), np.cumsum(b_bytes)

    @cached_property
    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of all pairs of tokens that share bytes, and how many: tokens by bytes times bytes by tokens."""
        size = int(self.a_ends[-1]) if len(self.a) else 0
        a = Rows(np.concatenate(([0], self.a_ends)), np.arange(size))
        b = Rows(np.arange(size + 1), np.repeat(np.arange(len(self.b)), np.diff(self.b_ends, prepend=0)))
        return tuple(np.concatenate(parts) for parts in zip(*product(a, b))) if size else (np.zeros(0, int),) * 3

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the pairs that end together; each closes a group."""
        a, b, _ = self.overlaps
        together = self.a_ends[a] == self.b_ends[b]
        return a[together], b[together]

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token, for either tokenizer."""
        return tuple(np.cumsum(np.bincount(last + 1, minlength=len(ids) + 1))[:len(ids)]
                     for last, ids in zip(self.links, (self.a, self.b)))

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All pairs of tokens of the same group, in blocks: tokens by groups times groups by tokens."""
        a, b = self.groups
        count = len(self.links[0])
        return product(Rows(np.arange(len(a) + 1), a), Rows(np.searchsorted(b, np.arange(count + 1)), np.arange(len(b))))

    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each group as text, ``a1,a2|b1;a3|b2,b3;``: its bytes, and where each group ends."""
        (last_a, last_b), (group_a, group_b) = self.links, self.groups
        ids = np.zeros(len(self.a) + len(self.b), np.int64)
        marks = np.full(len(ids), ord(","), np.uint8)
        before = lambda last: np.concatenate(([0], last + 1))
        place_a = np.arange(len(self.a)) + before(last_b)[group_a]
        place_b = np.arange(len(self.b)) + before(last_a)[group_b + 1]
        ids[place_a], ids[place_b] = self.a, self.b
        marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
        digits, width = _digits(int(ids.max(initial=0)).bit_length())
        cells, width = digits[ids], width[ids]
        cells[np.arange(len(ids)), width] = marks
        return cells[np.arange(cells.shape[1]) <= width[:, None]], np.cumsum(width + 1)[place_b[last_b]]


@lru_cache(maxsize=4)
def _digits(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all numbers of so many bits, with room for one more character, and their number."""
    texts = [str(i) for i in range(1 << bits)]
    widest = len(texts[-1]) + 1
    return np.array(texts, f"S{widest}").view(np.uint8).reshape(-1, widest).copy(), np.array([len(t) for t in texts])


class Tokenizers:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), given as the contents of their files."""

    def __init__(self, definition: str, model: bytes):
        pieces, merges = byte_pieces(definition)
        if sorted(merges, key=merges.get) != sorted(merges):
            raise ValueError("the ids of the byte-level vocabulary must follow the order of its merges")
        ranks = {p: i for i, p in pieces.items() if len(p) == 1 or i in merges}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.b_bytes = [self._bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by A, with a space in front, and by B; none where their bytes aren't those of the text."""
        none, out = np.zeros(0, np.int64), []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            # Bytes always come back from A; B may have changed characters or white space.
            same = bool(text) and b"".join([self.b_bytes[i] for i in b]) == (" " + text).encode()
            a = self.a.encode_ordinary(" " + text) if same else []
            out.append((np.array(a, np.int64), np.array(b, np.int64)) if same else (none, none))
        return out

    def align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Alignment:
        a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
        return Alignment(a, self.a_sizes[a], b, self.b_sizes[b])


@lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)


def _in_parts(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _sent(spark: SparkSession, definition: str, model: str):
    with open(definition) as one, open(model, "rb") as other:
        return spark.sparkContext.broadcast((one.read(), other.read()))


def align(spark: SparkSession, text: Column, tokenizer: str, model: str) -> Column:
    """Struct column that aligns the tokens of a text by two tokenizers.

    ``a`` and ``b`` are the token ids, ``overlaps`` all pairs of tokens that
    share bytes: their positions, the number of bytes, and whether they end
    together. ``tokenizer`` (JSON) and ``model`` are files on the driver.

    Texts that are null or empty, or that a tokenizer can't give back byte by
    byte, have no tokens.
    """
    sent = _sent(spark, tokenizer, model)

    @F.pandas_udf("a array<int>, b array<int>, overlaps array<struct<a int, b int, bytes int, ends boolean>>")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        both, out = _tokenizers(*sent.value), []
        for part in _in_parts(texts):
            for a, b in both.encode(part):
                found = both.align([(a, b)])
                i, j, size = found.overlaps
                ends = found.a_ends[i] == found.b_ends[j]
                out.append((a, b, list(zip(i.tolist(), j.tolist(), size.tolist(), ends.tolist()))))
        return pd.DataFrame(out, columns=["a", "b", "overlaps"])

    return aligned(text)


def _digests(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """The counts of each row's alignment, a digest of its groups, and its links as pairs of ids (a times B's size plus b).

    Rows with many links go on in further rows of the same number, which have nothing but links.
    """
    spark = docs.sparkSession
    sent = _sent(spark, tokenizer, model)
    columns = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _tokenizers(*sent.value)
        size = len(both.a_bytes) * len(both.b_bytes)
        for batch in batches:
            names = zip(batch["row"].tolist(), batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None))
            for part in _in_parts(batch["text"]):
                encoded = both.encode(part)
                found = both.align(encoded)
                i, j = found.links
                until = np.searchsorted(i, np.cumsum([len(a) for a, _ in encoded]))
                of_text = np.repeat(np.arange(len(part)), np.diff(until, prepend=0))
                pairs = np.sort(of_text * size + found.a[i] * len(both.b_bytes) + found.b[j]) % size
                written, ends = found.written()
                start, at, out = 0, 0, []
                for (a, b), end in zip(encoded, until.tolist()):
                    row, doc_id = next(names)
                    stop = int(ends[end - 1]) if end > start else at
                    sha256 = hashlib.sha256(written[at:stop - 1].tobytes()).hexdigest() if len(a) else ""
                    out.append((row, doc_id, len(a), len(b), end - start, end - start, sha256, pairs[start:min(end, start + LINKS)]))
                    out += [(row, *[None] * 6, pairs[k:min(end, k + LINKS)]) for k in range(start + LINKS, end, LINKS)]
                    start, at = end, stop
                yield pd.DataFrame(out, columns=columns, dtype=object)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        digest, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>")


def linked_pairs(pairs: DataFrame, b_size: int) -> DataFrame:
    """Count ``pairs`` (pair: a's id times ``b_size`` plus b's): pair, links, and best, if no other of the same b has more."""
    counts = saved(pairs.groupBy("pair").agg(F.count("*").alias("links")))
    b = F.col("pair") % b_size
    # As many rows as B has tokens, whatever the size of the corpus.
    most = F.broadcast(counts.groupBy(b.alias("b")).agg(F.max("links").alias("most")))
    return counts.join(most, b == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def alignment_summary(docs: DataFrame, tokenizer: str, model: str, frequent: int = FREQUENT) -> DataFrame:
    """Align all rows of ``docs`` (doc_id, text) and rate their links by the whole corpus.

    Returns per row: doc_id, n_a, n_b, n_groups, n_links (pairs that end
    together), n_best (links to the A id that most often ends with their B id,
    ties included), count_sum (how often each link's pair of ids occurs in the
    corpus, added up) and groups_sha256 (over ``a1,a2|b1;a3|b2,b3``, '' without
    tokens). Rows without tokens (see ``align``) have zeros; repeated rows
    count each; other columns aren't read.
    """
    spark = docs.sparkSession
    rows = stored(_digests(docs, tokenizer, model))
    with open(model, "rb") as file:
        b_size = SentencePieceProcessor(model_proto=file.read()).get_piece_size()
    counts = saved(linked_pairs(rows.select(F.explode("pairs").alias("pair")), b_size))
    common = counts.orderBy(F.desc("links"), "pair").limit(frequent).toPandas().sort_values("pair")
    sent = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "links", "best")])

    @F.pandas_udf("n_best long, count_sum long, rare array<long>")
    def rated(pairs: pd.Series) -> pd.DataFrame:
        known, links, best = sent.value
        out = []
        for asked in pairs:
            at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
            hit = known[at] == asked if len(asked) else np.zeros(0, bool)
            out.append((int(best[at[hit]].sum()), int(links[at[hit]].sum()), asked[~hit]))
        return pd.DataFrame(out, columns=["n_best", "count_sum", "rare"])

    parts = stored(rows.withColumn("r", rated("pairs")).select("*", "r.*").drop("r", "pairs"))
    rare = parts.select("row", F.explode("rare").alias("pair")).join(counts, "pair").select(
        "row", F.col("best").cast("long").alias("n_best"), F.col("links").alias("count_sum"))
    whole = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    both = parts.drop("rare").unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        *[F.max(c).alias(c) for c in whole], F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return both.select(*whole[:5], "n_best", "count_sum", "groups_sha256")


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents aligned between byte_bpe_50k.json and piece_bpe_32k.model.

    Both lie in the folder ``tokenizers``, by default the one that TOKENIZER_DIR names.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_summary(read_documents(spark, folder), os.path.join(home, "byte_bpe_50k.json"),
                             os.path.join(home, "piece_bpe_32k.model"))
