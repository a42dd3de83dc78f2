"""Batched search for the best split of words into vocabulary pieces.

Words of equal length advance together, one symbol at a time. At each
position the hashes of all substrings that end there probe the sorted keys of
the vocabulary, and the best of the pieces found becomes the back pointer.

Vocabularies score splits in one of two ways. Under "unigram" the best split
has the highest sum of piece scores. Under "bpe" pieces arise by merging
neighbours in a fixed order of ranks; there a split is right exactly if each
pair of neighbouring pieces is, so a piece may only follow the last piece of
the best split before it if no merge reaches across their border.
"""

from __future__ import annotations

import json

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.int64).max
#: Matrix cells that one step of the search may hold.
CELLS = 1_000_000


def _hash(symbols: list[int]) -> int:
    value = 0
    for s in symbols:
        value = (value * int(BASE) + s + 1) % 2**64
    return value


class _Lookup:
    """Values by uint64 key; a bitmap spares most absent keys the binary search."""

    def __init__(self, values: dict[int, int], missing: int):
        self.keys = np.array(sorted(values), np.uint64)
        self.values = np.array([values[k] for k in sorted(values)], np.int64)
        self.missing, self.bits = missing, np.zeros(1 << 22, bool)
        self.bits[self._spot(self.keys)] = True

    @staticmethod
    def _spot(keys: np.ndarray) -> np.ndarray:
        return (keys * BASE >> np.uint64(42)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.shape, self.missing, np.int64)
        likely = np.nonzero(self.bits[self._spot(keys)])
        asked = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == asked, self.values[at], self.missing)
        return out


class PieceTable:
    """A vocabulary prepared for the search.

    ``pieces`` gives the symbols of each piece (bytes or code points) by id.
    Symbols without a piece of their own get the id ``unknown``. Exactly one
    of ``scores`` (unigram) and ``merges`` (bpe: rank by pair of ids and the
    id that it makes) is given.
    """

    def __init__(self, pieces: dict[int, tuple[int, ...]], scores: dict[int, float] | None = None,
                 merges: dict[tuple[int, int], tuple[int, int]] | None = None):
        self.unknown = max(pieces) + 1
        self.size = self.unknown + 1
        if merges is not None:
            self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
            self.rank = np.full(self.size, -1, np.int64)
            single = {p[0]: i for i, p in pieces.items() if len(p) == 1}
            reached = {}
            for i, symbols in pieces.items():
                last = self._build([single.get(s, self.unknown) for s in symbols], merges)
                if len(symbols) == 1 or last and last[2] == i:
                    reached[i] = symbols
                if last and last[2] == i:
                    self.left[i], self.right[i], self.rank[i] = last[0], last[1], last[3]
            pieces = reached
            self.pair_rank = _Lookup({a * self.size + b: rank for (a, b), (rank, _) in merges.items()}, NEVER)
        else:
            self.scores = np.full(self.size, min(scores.values()) - 10.0)
            self.scores[list(scores)] = list(scores.values())
        self.bpe = merges is not None
        self.ids = _Lookup({_hash(p): i for i, p in pieces.items()}, -1)
        self.longest = max(map(len, pieces.values()))

    @staticmethod
    def _build(parts: list[int], merges: dict) -> tuple[int, int, int, int] | None:
        """Merge ``parts`` by rank; the last merge as (left, right, made, rank) if one piece remains."""
        done = None
        while len(parts) > 1:
            found = [(merges[p][0], i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]
            if not found:
                return None
            rank, i = min(found)
            done = (parts[i], parts[i + 1], merges[parts[i], parts[i + 1]][1], rank)
            parts = [*parts[:i], done[2], *parts[i + 2:]]
        return done

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces ``left[i]`` and ``right[i]`` stay apart when their symbols are merged together.

        Both are taken apart again, the one that was made later first. They
        don't fit if the pieces that met at the border at some time would
        have merged before either was used up; of equal ranks the one further
        left goes first.
        """
        out, at = np.ones(len(left), bool), np.arange(len(left))
        until_l, until_r = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            rank = self.pair_rank((left * self.size + right).astype(np.uint64))
            across = (rank < until_l) & (rank <= until_r)
            out[at[across]] = False
            made_l, made_r = self.rank[left], self.rank[right]
            go = ~across & ((made_l >= 0) | (made_r >= 0))
            at, left, right, until_l, until_r, made_l, made_r = (
                x[go] for x in (at, left, right, until_l, until_r, made_l, made_r))
            later = made_l > made_r
            until_l, until_r = np.where(later, made_l, until_l), np.where(later, until_r, made_r)
            left, right = np.where(later, self.right[left], left), np.where(later, right, self.left[right])
        return out

    def split(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best splits of the words in the rows of ``symbols``, and of all their prefixes.

        Returns (last, start), each with a column for every prefix length from
        0 on: the id of the last piece of the prefix's best split, and where
        that piece starts.
        """
        n, length = symbols.shape
        codes = symbols.astype(np.uint64) + np.uint64(1)
        last, start = np.full((n, length + 1), self.unknown, np.int64), np.zeros((n, length + 1), np.int64)
        total = np.zeros((n, length + 1))
        hashes, rows = np.zeros((n, length), np.uint64), np.arange(n)
        for end in range(1, length + 1):
            low = max(0, end - self.longest)
            window = hashes[:, low:end]
            window *= BASE
            window += codes[:, end - 1:end]
            ids = self.ids(window)
            ids[:, -1] = np.where(ids[:, -1] < 0, self.unknown, ids[:, -1])
            row, col = np.nonzero(ids >= 0)
            piece, begin = ids[row, col], col + low
            if self.bpe:
                value = np.where(begin == 0, 0.0, -np.inf)
                inner = np.flatnonzero(begin)
                value[inner[self.fits(last[row[inner], begin[inner]], piece[inner])]] = 0.0
            else:
                value = total[row, begin] + self.scores[piece]
            lattice = np.full(ids.shape, -np.inf)
            lattice[row, col] = value
            best = lattice.argmax(axis=1)
            last[:, end], start[:, end], total[:, end] = ids[rows, best], best + low, lattice[rows, best]
        return last, start


def byte_letters() -> dict[str, int]:
    """Such vocabularies write each byte as one letter: printable ones as themselves, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_pieces(definition: str) -> tuple[dict[int, bytes], dict[int, int]]:
    """The bytes of each token of a byte-level BPE vocabulary, by id, and the rank of the merge that makes it."""
    model = json.loads(definition)["model"]
    byte_of = byte_letters()
    pieces = {i: bytes(map(byte_of.get, token)) for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    return pieces, {model["vocab"][token]: rank for rank, token in enumerate(merged)}


def byte_table(definition: str) -> PieceTable:
    """The table of a byte-level BPE vocabulary, given as its JSON definition; symbols are bytes."""
    model = json.loads(definition)["model"]
    byte_of = byte_letters()
    vocab = {token: i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
    return PieceTable({i: tuple(byte_of[c] for c in token) for token, i in vocab.items()}, merges=merges)


def equal_lengths(words: list, width: int) -> list[tuple[list[int], int]]:
    """Positions of ``words`` grouped by length, in groups whose search stays within the cell limit."""
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    out = []
    for length, members in by_length.items():
        step = max(1, CELLS // max(1, length * min(width, length)))
        out += [(members[i:i + step], length) for i in range(0, len(members), step) if length]
    return out
