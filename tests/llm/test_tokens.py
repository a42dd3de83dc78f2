import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobspark.llm import tokens
from jobspark.llm.pieces import PieceTable

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    with open(PATH) as file:
        return tokens.PrefixCounter(file.read())


def test_every_prefix_counts_as_the_library_encodes_it(library, counter):
    r = random.Random(2)
    # Made-up texts of letters that test white space, contractions, several scripts and long runs.
    texts = ["".join(r.choice("ab  \n\t'　ée中12!.\x1c\x85stvll 🙂́") for _ in range(r.randint(1, 25))) for _ in range(150)]
    texts += ["we're  here", "a \n\n b", "=" * 90 + "-" * 40, " " * 60 + "x", "international standardisation"]
    for text, steps in zip(texts, counter.steps(texts)):
        want = [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert np.cumsum(steps, dtype=int).tolist() == want, text


def test_report_matches_library(spark, documents, library, prose, tmp_path):
    texts = [None, "", "x<|endoftext|>y  <|endoftext|>", prose(1, 900), "z" * 3000] + [prose(i, 30) for i in range(20)]
    documents(list(enumerate(texts))).withColumn("counts", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    for r in tokens.token_count_report(spark, str(tmp_path)).collect():
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512)


def test_truncation_and_budget_questions(spark, documents, library, prose):
    text = prose(7, 40)
    held = documents([(1, text), (2, None)]).withColumn("c", tokens.prefix_steps(spark, F.col("text"), PATH))
    asked = held.select("doc_id", tokens.tokens_before(F.col("c.steps"), F.lit(33)).alias("n"),
                        tokens.characters_within(F.col("c.steps"), F.lit(20)).alias("chars")).orderBy("doc_id").collect()
    count = lambda n: len(library.encode(text[:n], add_special_tokens=False).ids)
    assert asked[0]["n"] == count(33)
    assert asked[0]["chars"] == max(n for n in range(len(text) + 1) if count(n) <= 20)
    assert (asked[1]["n"], asked[1]["chars"]) == (0, 0)


def test_unigram_split_has_the_best_total_score():
    r = random.Random(4)
    pieces = {i: p for i, p in enumerate([(1,), (2,), (1, 2), (2, 1), (1, 1, 2), (2, 2), (1, 2, 1, 2)])}
    scores = {i: -r.random() * 3 for i in pieces}
    table, by_symbols = PieceTable(pieces, scores=scores), {p: scores[i] for i, p in pieces.items()}
    words = np.array([[r.randint(1, 2) for _ in range(9)] for _ in range(50)])

    def best(word):
        return max([by_symbols[word[:k]] + best(word[k:]) for k in range(1, 5) if word[:k] in by_symbols], default=0.0)

    last, start = table.split(words)
    for word, ids, starts in zip(words.tolist(), last, start):
        end, total = len(word), 0.0
        while end:
            total += scores[ids[end]]
            end = starts[end]
        assert total == pytest.approx(best(tuple(word)))
