import numpy as np
import pandas as pd
import pytest

from jobspark.llm import embeddings


def plain(rows, least=0.9):
    """Links and components by comparing every pair."""
    units = {}
    for i, v in rows:
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            units[i] = np.array(v, float) / np.linalg.norm(v)
    near = {i: {j for j in units if i != j and len(units[i]) == len(units[j]) and float(units[i] @ units[j]) >= least} if i in units else set() for i, _ in rows}
    root = {i: i for i, _ in rows}
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in near[i])]) for i in root}
    return {i: (len(near[i]), root[i], root[i] == i) for i in root}


@pytest.mark.parametrize("chunk", [4, 30, 2000])
def test_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(embeddings, "CHUNK", chunk)
    r = np.random.default_rng(chunk)
    base = r.normal(size=(12, 8))
    vectors = [base[i % 12] + 0.25 * r.normal(size=8) for i in range(80)] + [base[0]] * 3 + [5 * base[0], -base[0]]
    rows = list(enumerate([np.float32(v).tolist() for v in vectors]))
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0, 2.0]),
             (905, []), (907, [2.0, 4.0]), (908, [-3.0]), (909, [-1.0]), (906, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {x["vec_id"]: (x["n_links"], x["component_id"], x["kept"]) for x in embeddings.near_vectors(table).collect()}
    assert got == plain(rows)


def test_empty_table(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_chunk_links_its_vectors_across_slices(monkeypatch):
    monkeypatch.setattr(embeddings, "SLICE", 7)
    r = np.random.default_rng(3)
    base = r.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + 0.25 * r.normal(size=8)).tolist()) for i in range(80)]
    chunk = embeddings._Chunk(pd.DataFrame(rows, columns=["node", "embedding"]).assign(copies=1), 0.9)
    chunk.meet_itself()
    got = {x.node: (x.links, x.linked, x.linked == x.node) for x in chunk.result().itertuples()}
    assert got == {node: found for node, found in plain(rows).items() if found[0]}


def test_a_few_thousand_vectors_are_not_copied(spark):
    r = np.random.default_rng(5)
    rows = [(i, 1, v) for i, v in enumerate(r.normal(size=(4000, 4)).tolist())]
    vectors = spark.createDataFrame(rows, "node long, copies long, embedding array<double>")
    assert embeddings._deal(vectors, 0.45).count() == 4000
