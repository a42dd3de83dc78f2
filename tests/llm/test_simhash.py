import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from jobspark.llm import simhash


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    """Smallest id reachable from each id over links of few differing bits."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_brute_force(documents, prose):
    texts = [None, "", " \n", "one two", "ONE two", "a b c d"] + [prose(i, 60) for i in range(12)]
    texts += [t + " tail" for t in texts[6:12]] + [texts[7], texts[7]]
    rows = list(enumerate(texts))
    want = {i: plain_fingerprint(t) for i, t in rows}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(rows)).collect()}
    assert {i: r["fp"] % 2**64 for i, r in got.items()} == want
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(want)


def test_full_shards_and_chains_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 7)
    r = random.Random(3)
    prints = [r.getrandbits(64)]
    for _ in range(60):
        prints.append(prints[-1] ^ sum(1 << b for b in r.sample(range(64), 3)))
    prints += [r.getrandbits(64) for _ in range(40)]
    signed = [(int(np.array(p, np.uint64).view(np.int64)),) for p in prints]
    found = simhash.fingerprint_groups(spark.createDataFrame(signed, "fp long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["root"], {row["root"]}).add(row["node"])
    want = plain_groups(dict(enumerate(prints)))
    expected = {}
    for i, root in want.items():
        expected.setdefault(root, set()).add(signed[i][0])
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_tree_search_is_exact():
    r = np.random.default_rng(0)
    base = r.integers(0, 2**63, 40).astype(np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) for b in r.integers(0, 63, 9)]))
    pairs = {(int(a), int(b)) for x, y in simhash.BKTree(prints, leaf=2).within(prints, 2) for a, b in zip(x, y)}
    far = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert pairs == set(zip(*map(np.ndarray.tolist, np.nonzero(far <= 2))))


def test_one_row_of_each_group_stays(spark, documents, prose):
    a, b = prose(1, 50), prose(2, 50)
    rows = [(5, a), (3, a), (3, a), (9, b), (None, b), (None, prose(3, 50)), (None, prose(4, 50))]
    kept = simhash.keep_one_per_group(documents(rows).withColumn("fp", F.lit("x")))
    assert kept.columns == ["doc_id", "text", "fp"]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept.collect()) == sorted(
        [(3, a), (9, b), (-1, prose(3, 50)), (-1, prose(4, 50))])
    plain = simhash.keep_one_per_group(documents([(5, a), (3, a), (9, b)]))
    assert {r["doc_id"] for r in plain.collect()} == {3, 9}
    assert simhash.keep_one_per_group(documents([])).count() == 0
