import random
import re

import numpy as np

from jobspark.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, seen = (text or "").split("\n"), set()
    repeated = 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(again)]


def made_up(r, good):
    """Made-up documents: good ones are prose, bad ones are full of symbols."""
    words = ["".join(r.choice("aeiost") for _ in range(r.randint(2, 7))) for _ in range(r.randint(60, 90))]
    return " ".join(words) + "." if good else " | ".join(words)


def test_counts_match_plain_ones():
    r = random.Random(6)
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "é b\xa0c\n\né b\xa0c\n #$%"]
    texts += [" ".join(r.choice(["a", "b", "ç", "d\n", "#|", "\x1cx"]) for _ in range(60)) for _ in range(40)]
    for text in texts:
        assert quality.statistics(None if text is None else text.encode())[0] == plain_counts(text)


def test_trees_learn_and_keep_their_directions():
    r = np.random.default_rng(1)
    x = r.random((4000, 3))
    good = ((x[:, 0] < 0.6) & (x[:, 1] + 0.2 * r.random(4000) > 0.4)).astype(float)
    trees = quality.fit(x[:3000], good[:3000], [-1, 1, 0])
    assert ((trees.chance(x[3000:]) > 0.5) == good[3000:]).mean() > 0.93
    for feature, sign in ((0, -1), (1, 1)):
        steps = np.repeat(x[:50], 30, axis=0)
        steps[:, feature] = np.tile(np.linspace(0, 1, 30), 50)
        assert (sign * np.diff(trees.chance(steps).reshape(50, 30), axis=1) >= -1e-12).all()


def test_report_and_stage(spark, documents, tmp_path):
    r = random.Random(8)
    rows = [(i, made_up(r, i % 3 > 0)) for i in range(300)] + [(900, None), (901, ""), (902, "same old words " * 40)]
    docs = documents(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5000, 1), (3, None)], "doc_id long, quality long")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {x["doc_id"]: x for x in quality.quality_report(spark, str(tmp_path)).collect()}
    for i, text in rows:
        n, *_, repeated = plain_counts(text)
        assert got[i]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
    assert {i for i in range(200, 300) if got[i]["kept"]} == {i for i in range(200, 300) if i % 3 > 0}
    assert not any(got[i]["kept"] for i in (900, 901, 902))
    kept = quality.keep_good(docs.withColumn("kept", docs["doc_id"]), labels)
    assert kept.columns == ["doc_id", "text", "kept"]
    assert {x["doc_id"] for x in kept.collect()} == {i for i, x in got.items() if x["kept"]}
    assert quality.keep_good(docs, labels.limit(0)).count() == 300
    assert quality.keep_good(docs.limit(0), labels).count() == 0
