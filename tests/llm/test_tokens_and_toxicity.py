"""The encoder against the tokenizers library, the classifier on held-out texts made up for the test."""

import os

import numpy as np
import pytest

from tessera.llm import bpe, toxicity

TEXTS = [
    None, "", " ", "\n", "Hello world", " lead", "trail ", "a  b\n\n c\t d\r\n", "don't we'll 123 45x ... ?!", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
    "é ü ß 漢字かな \U0001f600\U0001f600 नमस्ते", "x<|endoftext|> y<|endoftext|><|endoftext", "a\x1cb \x85 c d   e​ f\x0b g", "the.\nThe end.\n", "\x00\x01 \x7f", "0101010101" * 30, " \n a", "thththereinging" * 20,
]


def test_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = np.random.default_rng(1)
    pieces = ["th", "er", "ing", " ", "é", "an", "\n", "ión", "A", "1", "!", "e", "st", "'s", "  "]
    texts = TEXTS + ["".join(draw.choice(pieces, draw.integers(1, 80))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.tokenize(docs).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == want, repr(texts[row.doc_id])
        assert row.decoded_text == library.decode(want, skip_special_tokens=False)


def made_up_reviews(n, seed):
    draw = np.random.default_rng(seed)
    common = [f"{a}{b}" for a in "bcdfghjklm" for b in ("an", "or", "it", "us")]
    mild, harsh = ["silly", "daft"], ["vile", "rotten"]
    rows = []
    for i in range(n):
        grade = int(draw.choice(3, p=[0.7, 0.2, 0.1]))
        rows.append((i, " ".join([*draw.choice(common, 40), *([] if not grade else draw.choice(mild if grade == 1 else harsh, 2))]), grade))
    return rows


def test_grades_are_learned_in_order(spark):
    rows = made_up_reviews(1500, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    held_out = spark.createDataFrame([*made_up_reviews(400, 2), (1000, None, None), (1001, "", None)], "doc_id long, text string, severity int")
    got = {r.doc_id: r for r in toxicity.score(held_out, model).collect()}
    truth = {i: g for i, _, g in made_up_reviews(400, 2)}
    assert np.mean([(got[i].toxic_chance >= 0.5) == (g > 0) for i, g in truth.items()]) > 0.98
    mean = [np.mean([got[i].severity for i, g in truth.items() if g == k]) for k in range(3)]
    assert mean[0] < 0.2 < mean[1] < mean[2]
    assert got[1000].toxic_chance < 0.5 and len(got) == 402
    kept = toxicity.drop_toxic(held_out, model)
    assert kept.columns == held_out.columns and {r.doc_id for r in kept.collect()} >= {1000, 1001}


@pytest.mark.parametrize("rows", [[], [(1, "a b", 0)], [(1, None, None)]])
def test_without_grades_nothing_is_toxic(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.train(docs, docs)).count() == len(rows)
