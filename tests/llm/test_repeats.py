"""Both substring operators against brute force on small texts made up for the test."""

import hashlib
import re

import numpy as np
import pytest

from tessera.llm import substring_dedup, suffix_dedup


def made_up_rows(seed=3):
    draw = np.random.default_rng(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(60)]
    base = [" ".join(draw.choice(words, 80)) for _ in range(4)]
    rows = []
    for i in range(60):
        cut = draw.integers(0, 200)
        passage = base[draw.integers(4)][cut:cut + int(draw.integers(30, 400))]
        rows.append((int(i * 7 % 61), " ".join(draw.choice(words, draw.integers(0, 60))) + draw.choice([" ", "\n", "\t "]) + passage, "x"))
    same = "a" * 500
    return rows + [(100, None, None), (101, "", "x"), (102, same, "x"), (103, same + "b", "x"), (104, "ab" * 200, "x"), (105, "ab" * 150, "x"), (None, base[0], "x"), (106, base[0], "y"), (107, "one two " * 90, "y"), (108, "two one " * 60, "y"), (109, base[1] + " " + base[2] + " " + base[1], "y")]


def brute(rows, units_of, length):
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    first = {}
    for i, text, _ in order:
        units = units_of(text or "")
        for k in range(len(units) - length + 1):
            first.setdefault(tuple(units[k:k + length]), (i is None, i or 0))
    out = {}
    for i, text, _ in rows:
        units = units_of(text or "")
        gone = [False] * len(units)
        for k in range(len(units) - length + 1):
            if first[tuple(units[k:k + length])] < (i is None, i or 0):
                gone[k:k + length] = [True] * length
        out[i] = (units, gone)
    return out


def spans(gone):
    return [(m.start(), m.end()) for m in re.finditer("1+", "".join("01"[g] for g in gone))]


@pytest.mark.parametrize("pack_bytes", [700, 1 << 20])
def test_bytes_seen_earlier_are_removed(spark, pack_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, pack string")
    want = brute(rows, lambda t: list(t.encode()), 50)
    got = suffix_dedup.remove_repeats(docs, pack_bytes=pack_bytes).collect()
    assert len(got) == len(rows)
    for row in got:
        units, gone = want[row.doc_id]
        assert row.n_bytes == len(units)
        assert [(x.start, x.end) for x in row.removed] == spans(gone), row.doc_id
        assert bytes(row.kept) == bytes(u for u, g in zip(units, gone) if not g)


@pytest.mark.parametrize("pack_bytes", [700, 1 << 20])
def test_passages_seen_earlier_are_removed(spark, pack_bytes):
    rows = made_up_rows(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    want = brute(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 20)
    got = substring_dedup.remove_repeats(docs, length=20, anchor=5, pack_bytes=pack_bytes).collect()
    assert len(got) == len(rows)
    for row in got:
        units, gone = want[row.doc_id]
        assert row.n_words == len(units)
        assert [(x.start, x.end) for x in row.removed] == spans(gone), row.doc_id
        assert bytes(row.kept).decode() == " ".join(u for u, g in zip(units, gone) if not g)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0


def test_queries_give_digests(spark, tmp_path):
    # Input made up for the test: the second document repeats the first.
    text = " ".join(f"n{i}" for i in range(70))
    spark.createDataFrame([(1, text), (2, "start " + text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = {r.doc_id: r for r in substring_dedup.removed_passages(spark, str(tmp_path)).collect()}
    assert (row[2].n_words, row[2].n_removed, row[2].kept_sha256) == (71, 70, hashlib.sha256(b"start").hexdigest())
    row = {r.doc_id: r for r in suffix_dedup.removed_repeats(spark, str(tmp_path)).collect()}
    assert (row[1].n_removed, row[2].n_spans, row[2].kept_sha256) == (0, 1, hashlib.sha256(b"start ").hexdigest())
