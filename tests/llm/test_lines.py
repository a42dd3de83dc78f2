import hashlib
import random

import numpy as np

from jobspark.llm import lines

SPACE = "\t\n\x0b\x0c\r "


def plain_drop(rows, least=3):
    """What each document keeps, by comparing all lines with all."""
    fold = str.maketrans(lines.UPPER, lines.LOWER)
    key = lambda line: line.strip(SPACE).translate(fold)
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc)
    gone = {k: max(d) for k, d in holders.items() if len(d) >= least}
    return {doc: [x for x in (text or "").split("\n") if gone.get(key(x), doc) == doc] for doc, text in rows}


def rows_with_repeats(prose):
    r = random.Random(5)
    pool = [prose(i, 5) + " common line" for i in range(8)] + ["short", "", "É" * 20, "é" * 20, " " + "x" * 19]
    rows = [(i, "\n".join(r.choice([str.upper, str, lambda s: f" \t{s}\r"])(r.choice(pool)) for _ in range(9)))
            for i in range(30)]
    return rows + [(40, None), (41, ""), (42, pool[0]), (43, "\n".join([pool[1]] * 500))]


def test_report_matches_brute_force(documents, prose, tmp_path, spark):
    rows = rows_with_repeats(prose)
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_drop(rows)
    got = {r["doc_id"]: r for r in lines.repeated_line_report(spark, str(tmp_path)).collect()}
    for doc, text in rows:
        total = (text or "").count("\n") + 1
        digest = hashlib.sha256("\n".join(want[doc]).encode()).hexdigest()
        assert (got[doc]["n_lines"], got[doc]["n_dropped"], got[doc]["kept_sha256"]) == (
            total, total - len(want[doc]), digest)


def test_without_filters_the_counts_alone_decide(documents, prose, monkeypatch):
    monkeypatch.setattr(lines, "MAX_FILTER_BYTES", 0)
    rows = rows_with_repeats(prose)
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(documents(rows)).collect()}
    assert {d: t or "" for d, t in got.items()} == {d: "\n".join(k) for d, k in plain_drop(rows).items()}


def test_deleting_documents_undoes_their_insertion(documents, prose):
    rows = rows_with_repeats(prose)
    first, later = documents(rows[:20]), documents(rows[20:])
    before = lines.line_holders(first)
    both = lines.add_documents(before, later)
    assert set(both.collect()) == set(lines.line_holders(documents(rows)).collect())
    undone = lines.remove_documents(both, later)
    assert set(undone.collect()) == set(before.collect())
    assert set(lines.reference_counts(undone).collect()) == set(lines.reference_counts(before).collect())


def test_filter_finds_all_keys_and_forgets_deleted_ones():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    made = lines.CuckooFilter(4000)
    assert made.insert(keys[:4000])
    assert made.contains(keys[:4000]).all()
    assert made.contains(keys[4000:]).mean() < 0.01
    made.delete(keys[:2000])
    assert made.contains(keys[2000:4000]).all()
    assert made.contains(keys[:2000]).mean() < 0.01


def test_rows_without_id_and_odd_tables(documents, spark):
    line = "the same long line in every row"
    kept = lines.drop_repeated_lines(documents([(None, line), (1, line), (1, line), (2, line)])).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, ""), (1, ""), (1, ""), (2, line)]
    assert lines.drop_repeated_lines(documents([])).count() == 0
