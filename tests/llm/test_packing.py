import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobspark.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_bins(sizes, room):
    """The least number of bins, by trying every way."""
    best = [len(sizes)]

    def put(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= room:
                put(i + 1, bins[:b] + (bins[b] + sizes[i],) + bins[b + 1:])
        put(i + 1, (*bins, sizes[i]))

    put(0, ())
    return best[0]


def test_evolved_packing_is_valid_and_near_the_optimum():
    r, extra = random.Random(1), 0
    for seed in range(25):
        sizes = np.array(sorted((r.randint(1, 60) for _ in range(9)), reverse=True))
        bins = packing.evolve(sizes, [], 100, seed)
        filled = np.bincount(bins, sizes)
        assert (bins >= 0).all() and filled.max() <= 100
        extra += (filled > 0).sum() - fewest_bins(sizes.tolist(), 100)
    assert extra <= 1


def test_crossover_keeps_every_piece_once():
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 70, 300)
    one, other = (packing.evolve(sizes, [], 100, seed) for seed in (1, 2))
    child = packing.cross(sizes, one, other, 100, draw)
    assert (child >= 0).all() and np.bincount(child, sizes).max() <= 100


@pytest.mark.parametrize("block", [40, 4000])
def test_documents_are_packed_whole_and_gapless(documents, prose, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK", block)
    texts = [None, "", "It's <|endoftext|> É́  é\x85x\x1cy", prose(1, 900)]
    texts += [prose(i, 3 + 11 * (i % 23)) for i in range(150)] + [prose(5, 20)] * 5
    length, library = 512, Tokenizer.from_file(PATH)
    got = packing.pack_documents(documents(list(enumerate(texts))), PATH, length).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        cut = [ids[k:k + length] for k in range(0, len(ids), length)]
        found = sorted(pieces[i], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found] == [
            (k, k * length, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]
    for rows in sequences.values():
        end = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= length
    total = sum(r["length"] for r in got)
    assert len(sequences) <= -(-total // length) + 2


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), PATH).count() == 0


def test_ids_match_the_library_however_little_is_remembered(monkeypatch, prose):
    monkeypatch.setattr(packing, "REMEMBERED", 300)
    library, ids = Tokenizer.from_file(PATH), packing._Ids(open(PATH).read())
    r = random.Random(4)
    letters = "etaoinshrdluETAOINé ñÅÿŁ.,'-1日İıªΣſ́\xa0\x85"
    texts = ["", ".", ",,", "a.", "Don't stop, naïve I'LL", "İstanbul. ΟΔΟΣ ſo", prose(3, 400)]
    texts += ["".join(r.choice(letters) for _ in range(80)) for _ in range(300)]
    for start in range(0, len(texts), 20):
        some = texts[start:start + 20]
        got = [np.frombuffer(i, "<u4").tolist() for i in ids([t.encode() for t in some])]
        assert got == [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
