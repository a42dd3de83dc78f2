import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from jobspark.llm import alignment, pieces


@pytest.fixture(scope="module")
def files():
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")


def plain(files, texts):
    """Each text's tokens by the libraries themselves, as (id, end) in bytes, and its groups."""
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    back = pieces.byte_letters()
    out = []
    for text in texts:
        sides = []
        for ids, bytes_of in (
            (a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(back[c] for c in a.id_to_token(i))),
            (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
             else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            parts = [bytes_of(i) for i in ids]
            sides.append((b"".join(parts), list(zip(ids, np.cumsum([len(p) for p in parts]).tolist()))))
        same = text and sides[0][0] == sides[1][0] == (" " + text).encode()
        out.append([s[1] if same else [] for s in sides])
    return out


TEXTS = [None, "", " ", "a", "Hello world", "naïve café 日本語 🙂", "spaces   and\ttabs\n\nlines", "a▁b", "<|endoftext|> </s>",
         "unbelievably antidisestablishmentarianism", "x" * 300, "Hello world", "1234567890 !!??", "\x00\x7f", "Hello", "ＡＢ 　c"]


def test_summary_matches_the_libraries(spark, documents, prose, files):
    texts = TEXTS + [prose(i, 60) for i in range(12)] + [prose(99, 1500)]
    table = documents(list(enumerate(texts)) + [(4, texts[4])])
    pairs, expected = Counter(), []
    for a, b in plain(files, texts + [texts[4]]):
        ends = dict((end, i) for i, end in b)
        links = [(i, ends[end]) for i, end in a if end in ends]
        cuts = [end for i, end in a if end in ends]
        groups = [(",".join(str(i) for i, e in a if lo < e <= hi), ",".join(str(i) for i, e in b if lo < e <= hi))
                  for lo, hi in zip([0, *cuts], cuts)]
        pairs.update(links)
        expected.append((len(a), len(b), links, ";".join("|".join(g) for g in groups)))
    most = Counter()
    for (_, j), count in pairs.items():
        most[j] = max(most[j], count)
    rows = [(k % len(texts) if k < len(texts) else 4, n_a, n_b, len(links), len(links),
             sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for k, (n_a, n_b, links, text) in enumerate(expected)]
    for frequent in (alignment.FREQUENT, 5):
        got = alignment.alignment_summary(table.withColumn("row", table["text"]), *files, frequent=frequent)
        assert sorted(map(tuple, got.collect())) == sorted(rows)
    assert alignment.alignment_summary(table.limit(0), *files).count() == 0


def test_overlaps_and_shared_groups_match_plain_ones(spark, documents, prose, files):
    texts = TEXTS + [prose(9, 80)]
    both = alignment.Tokenizers(open(files[0]).read(), open(files[1], "rb").read())
    for (a, b), encoded in zip(plain(files, texts), both.encode(texts)):
        found = both.align([encoded])
        spans = [list(zip([0] + [e for _, e in side], [e for _, e in side])) for side in (a, b)]
        shared = [(i, j, min(e, f) - max(s, t)) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1])
                  if min(e, f) > max(s, t)]
        assert list(zip(*map(np.ndarray.tolist, found.overlaps))) == shared
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        group = lambda end: int(np.searchsorted(cuts, end))
        pairs = [(i, j) for i, (_, e) in enumerate(a) for j, (_, f) in enumerate(b) if group(e) == group(f)]
        blocks = [list(zip(i.tolist(), j.tolist())) for i, j, _ in found.shared_groups()]
        assert sum(blocks, []) == pairs
    row = documents([(1, "Hello world")]).select(alignment.align(spark, "text", *files).alias("x")).first()["x"]
    assert [o["ends"] for o in row["overlaps"]] == [True, True] and len(row["a"]) == len(row["b"]) == 2


def test_products_add_up_rows_in_any_order(monkeypatch):
    r = np.random.default_rng(5)
    monkeypatch.setattr(alignment, "TERMS", 20)
    rows = lambda m: alignment.Rows(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1])
    left, right = r.integers(0, 2, (9, 12)), r.integers(0, 2, (12, 7))
    total = np.zeros((9, 7), int)
    for i, j, value in alignment.product(rows(left), rows(right)):
        total[i, j] += value
    assert (total == left @ right).all()
