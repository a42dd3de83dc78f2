import random
from collections import Counter

from jobspark.llm import substrings


def plain(rows, length):
    """What is left of each text, by counting every string of ``length`` bytes."""
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc or 0, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def result(docs, length):
    return sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                  for r in substrings.remove_repeats(docs, length).collect())


def test_matches_counting_every_string(documents, prose):
    r = random.Random(11)
    passages = [prose(i, 30)[:n] for i, n in enumerate((60, 61, 75, 90, 130, 160))]
    texts = [None, "", "x" * 59, "x" * 60, "x" * 61, "ab" * 300, "é" * 40, prose(90, 9)[:60]]
    for i in range(60):
        parts = [prose(1000 + i, r.randint(1, 12)), r.choice(passages), prose(2000 + i, 3), r.choice(passages)[r.randint(0, 9):]]
        texts.append(r.choice(["", "é "]).join(r.sample(parts, r.randint(1, 4))))
    whole = prose(5, 80)
    texts += [whole, whole, whole[:200] + "!" + whole[200:], whole[:90] + "?" + whole[91:]]
    period = prose(6, 6)[:23]
    texts += [(period * 5)[:60 + k] for k in (0, 22)] + [(prose(7, 9)[:50] * 3)[:112]]
    rows = [(i or None, t) for i, t in enumerate(texts)]
    assert result(documents(rows), 60) == plain(rows, 60)


def test_default_length_and_empty_table(documents, prose):
    shared, r = prose(1, 100)[:420], [(1, prose(2, 40)), (2, None)]
    rows = r + [(3, "a" + shared + "b"), (4, shared[:399]), (5, "c" + shared[10:410]), (6, shared)]
    assert result(documents(rows), 400) == plain(rows, 400)
    assert result(documents([]), 400) == []
