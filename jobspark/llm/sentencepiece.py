"""SentencePiece encoding and decoding, searched in numpy for many words at once.

Words of equal length go through the piece lattice together (see ``pieces``).
Unigram models take the path with the highest sum of scores. BPE models define
their result by the order of merges, which no sum of scores reproduces; for
them the same lattice only admits pieces that fit behind the best path before
them, which leaves the one path that merging ends in.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from jobspark.llm.common import read_documents
from jobspark.llm.pieces import PieceTable, equal_lengths

SPACE = "▁"
#: No piece reaches across the borders of these parts of a text.
PARTS = re.compile(f"{SPACE}{{2,}}[^{SPACE}\n]*|{SPACE}?[^{SPACE}\n]+|{SPACE}|\n")
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2
#: Parts of text whose ids one Python worker remembers, and the characters that it takes on at once.
REMEMBERED = 700_000
AT_ONCE = 3_000_000


class Pieces:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that leave texts as they are, with a space in front, are supported")
        written = {i: p.piece for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER_DEFINED)}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in written.values()):
            raise ValueError("models with pieces across white space are not supported")
        self.library = SentencePieceProcessor(model_proto=model)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.text = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else
                     p.piece.replace(SPACE, " ").encode() if i in written else b"" for i, p in enumerate(spec.pieces)]
        self.unknown = spec.trainer_spec.unk_id
        symbols = {i: tuple(map(ord, p)) for i, p in written.items()}
        scores = {i: spec.pieces[i].score for i in written}
        if spec.trainer_spec.model_type == UNIGRAM:
            self.table = PieceTable(symbols, scores=scores)
        elif spec.trainer_spec.model_type == BPE:
            ids, merges = {p: i for i, p in written.items()}, {}
            for rank, i in enumerate(sorted((i for i in written if len(written[i]) > 1), key=lambda i: (-scores[i], i))):
                for cut in range(1, len(written[i])):
                    pair = ids.get(written[i][:cut]), ids.get(written[i][cut:])
                    if None not in pair:
                        merges[pair] = (rank, i)
            self.table = PieceTable(symbols, merges=merges)
        else:
            raise ValueError("only unigram and bpe models are supported")
        self.known: dict[str, bytes] = {}

    def learn(self, parts: list[str]) -> None:
        """Encode parts of texts and remember their ids."""
        # Runs of spaces have pieces of equal rank, for which the order of merges isn't defined by the ranks alone.
        wide = [p for p in parts if p.startswith(SPACE * 2)]
        for part, ids in zip(wide, self.library.encode([p[1:].replace(SPACE, " ") for p in wide], num_threads=1)):
            self.known[part] = np.array(ids, np.int32).tobytes()
        parts = [p for p in parts if not p.startswith(SPACE * 2)]
        for members, length in equal_lengths(parts, self.table.longest):
            symbols = np.frombuffer("".join([parts[i] for i in members]).encode("utf-32-le"), "<u4").reshape(-1, length)
            last, start = self.table.split(symbols)
            at, rows, columns = np.full(len(members), length), np.arange(len(members)), []
            while at.any():
                columns.append(np.where(at > 0, last[rows, at], -1))
                at = start[rows, at]
            ids = np.stack(columns[::-1], axis=1)
            inside = ids >= 0
            flat, ends = ids[inside].astype(np.int32).tobytes(), np.cumsum(inside.sum(axis=1)).tolist()
            odd = (ids == self.table.unknown).any(axis=1)
            for k, (a, b) in enumerate(zip([0, *ends], ends)):
                part = parts[members[k]]
                self.known[part] = flat[4 * a:4 * b] if not odd[k] else self._with_bytes(part, ids[k][inside[k]].tolist())

    def _with_bytes(self, part: str, ids: list[int]) -> bytes:
        """Spell symbols without a piece by their bytes; neighbours become one unknown piece if the model has no bytes."""
        out, at = [], 0
        for i in ids:
            if i != self.table.unknown:
                out.append(i)
                at += len(self.text[i].decode())
            else:
                out += [self.bytes[b] for b in part[at].encode()] if self.bytes else [self.unknown] * (out[-1:] != [self.unknown])
                at += 1
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [PARTS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        needed = set().union(*parts)
        if len(self.known) + len(needed) > REMEMBERED:
            self.known.clear()
        self.learn(list(needed - self.known.keys()))
        return [np.frombuffer(b"".join([self.known[p] for p in found]), np.int32) for found in parts]

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.text[i] for i in ids])
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _model(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column, model: str) -> Column:
    """Struct column of a text's piece ids, without begin and end marks, and whether they give the text back (restored).

    ``model`` is the file's path on the driver. Null and empty texts have no
    ids. Texts that hold the model's own mark for a space aren't restored.
    """
    sent = _model(spark, model)

    # Arrow lists hold the ids as they are; pandas would turn each into a Python object on the way to Spark.
    @F.arrow_udf("ids array<int>, restored boolean")
    def encoded(texts: pa.Array) -> pa.Array:
        pieces, done, held, size = _pieces(sent.value), [], [], 0

        def flush() -> None:
            found = pieces.encode(held)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))
            restored = pa.array([pieces.decode(f.tolist()) == text for f, text in zip(found, held)], pa.bool_())
            done.append(pa.StructArray.from_arrays([ids, restored], ["ids", "restored"]))
            held.clear()

        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > AT_ONCE:
                flush()
                size = 0
        flush()
        return pa.concat_arrays(done)

    return encoded(text)


def decode(spark: SparkSession, ids: Column, model: str) -> Column:
    """Column of the texts that piece ids stand for; null ids give null."""
    sent = _model(spark, model)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        pieces = _pieces(sent.value)
        return pd.Series([None if r is None else pieces.decode(np.asarray(r).tolist()) for r in rows], dtype=object)

    return decoded(ids)


def encoding_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """All documents encoded: doc_id, n_tokens, ids, and restored, whether decoding gives the text back.

    ``model`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = read_documents(spark, folder).select("doc_id", encode(spark, F.col("text"), path).alias("c"))
    return coded.select("doc_id", F.size("c.ids").cast("long").alias("n_tokens"), "c.ids", "c.restored")
