import zlib
from bisect import bisect_right
from collections import Counter

from jobspark.llm.sharding import range_splitters, shard_by_bytes


def test_shards_are_near_equal_and_gapless(documents, prose):
    rows = [(i, prose(i, 5 + i % 40)) for i in range(400)] + [(1000 + i, "a copy " * 9) for i in range(200)]
    rows += [(None, None), (5000, ""), (5001, None), (3, prose(3, 8)), (3, prose(3, 8)), (6000, prose(1, 900))]
    got = shard_by_bytes(documents(rows), ranges=16).collect()
    size = lambda text: len((text or "").encode()) + 1
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or -1, size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    total, largest = sum(size(t) for _, t in rows), max(size(t) for _, t in rows)
    held = {k: [r for r in got if r["shard"] == k] for k in range(8)}
    for members in held.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - total / 8) <= largest


def test_equal_texts_stay_together_where_they_fit(documents, prose):
    rows = [(i, prose(i % 200, 20)) for i in range(600)]
    shards = {}
    for r in shard_by_bytes(documents(rows)).collect():
        shards.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 7


def test_small_tables(documents):
    assert shard_by_bytes(documents([])).count() == 0
    assert [(r["slot"], r["size"]) for r in shard_by_bytes(documents([(1, None)])).collect()] == [(0, 1)]


def test_many_tiny_records_do_not_share_one_range(spark):
    """A third of the rows hold next to none of the bytes and lie side by side, yet no range gets many of them."""
    rows = [(f"a{i:06d}", 1, 0) for i in range(3000)] + [(f"b{i:06d}", 5000, i) for i in range(6000)]
    cuts = range_splitters(spark.createDataFrame(rows, "key string, size long, text_crc32 long"), 30_003_000, 9000, 32)
    held = Counter(bisect_right(cuts, key) for key, _, _ in rows)
    assert max(held.values()) < 900
