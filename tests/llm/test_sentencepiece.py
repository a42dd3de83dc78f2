import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from jobspark.llm import sentencepiece as op

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_ids_and_texts_match_the_library(library, prose):
    r = random.Random(9)
    # Made-up texts of letters that test runs of spaces, several scripts, bytes and mark-like strings.
    texts = ["".join(r.choice(["a", "b", "an", "tion", " ", "  ", "\n", "é", "日", "́", "🙂", "\t", "<s>", "7", "."])
                     for _ in range(r.randint(1, 30))) for _ in range(600)]
    texts += ["", " ", "   ", "a", "aaaa" * 40, "internationalisation of the  tokenisers", prose(1, 2000), "\x00", "-" * 70]
    with open(PATH, "rb") as file:
        pieces = op.Pieces(file.read())
    for text, ids in zip(texts, pieces.encode(texts)):
        assert ids.tolist() == library.encode(text), repr(text)
        assert pieces.decode(ids.tolist()) == text


def test_report(spark, documents, library, prose, tmp_path):
    texts = [None, "", "x", "z" * 3000, prose(2, 50), prose(2, 50)]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in op.encoding_report(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode(text or "")
        assert got[i]["n_tokens"] == len(got[i]["ids"]) and got[i]["restored"]
