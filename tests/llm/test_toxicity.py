import random
import zlib

import numpy as np

from jobspark.llm import toxicity


def made_up(prose, i, toxic):
    """Made-up documents: toxic ones have one sentence with an invented insult, which comes in many endings."""
    r = random.Random(i)
    sentences = [prose(100 * i + k, 9) for k in range(r.randint(3, 12))]
    if toxic:
        insult = r.choice(["zorgak", "quibbel"]) + r.choice(["", "s", "en", "isch", "haft", "ulo"])
        sentences[r.randrange(len(sentences))] += f" {insult}"
    return ". ".join(sentences) + "."


def test_report_finds_held_out_documents_and_their_sentences(spark, documents, prose, tmp_path):
    rows = [(i, made_up(prose, i, i % 4 == 0)) for i in range(700)] + [(9001, None), (9002, ""), (9003, " \n."), (None, "a b")]
    docs = documents(rows + rows[:1])
    docs.withColumn("toxic", docs["text"]).write.parquet(f"{tmp_path}/documents.parquet")
    # Held-out labels are the wrong way round: a model that saw them would fail.
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    labels = [(i, int((i % 4 == 0) != held(i))) for i in range(700)] + [(3, None), (5000, 1), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity.toxicity_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 1
    rated = [x for x in got if x["doc_id"] is not None and x["doc_id"] < 700]
    assert all(x["held_out"] == held(x["doc_id"]) for x in rated)
    tested = [x for x in rated if x["held_out"]]
    assert np.mean([x["predicted"] == (x["doc_id"] % 4 == 0) for x in tested]) > 0.97
    assert all(x["score"] == 0 for x in got if x["doc_id"] in (9001, 9002))

    model = toxicity.fit_on_labels(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int"))
    found = docs.where("doc_id >= 600").select("doc_id", "text", toxicity.toxicity(spark, docs["text"], model).alias("t"))
    for row in found.where("doc_id < 700").collect():
        worst = [row["text"][s["start"]:s["end"]] for s in row["t"]["sentences"]]
        bad = [s for s in worst if "zorgak" in s or "quibbel" in s]
        assert worst == bad and len(bad) == (row["doc_id"] % 4 == 0)


def test_without_toxic_labels_everything_is_clean(spark, documents):
    docs = documents([(1, "a few words"), (2, "and more")])
    for labels in ([], [(1, 0), (2, 0)]):
        model = toxicity.fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(x[0]["score"] < 1e-9 for x in docs.select(toxicity.toxicity(spark, docs["text"], model)).collect())


def test_sample_is_bounded_where_ids_repeat(spark, documents, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, bags: seen.append(len(bags)))
    toxicity.fit_on_labels(documents([(1, f"text {i}") for i in range(50)]), spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), 7)
    assert seen == [7]


def test_noisy_or_is_the_chance_of_any():
    odds = np.array([-3.0, 0.5, -1.0])
    chance = 1 / (1 + np.exp(-odds))
    assert abs(toxicity.noisy_or(odds) - (1 - np.prod(1 - chance))) < 1e-12 and toxicity.noisy_or(np.zeros(0)) == 0
