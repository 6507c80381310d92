"""Phrases against a count of every phrase in plain Python. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from tessera.llm import collocations


def every_phrase(rows, count, least, share=50):
    found = []
    for lang in sorted({r[0] or "und" for r in rows}):
        f = Counter()
        for text in (r[1] or "" for r in rows if (r[0] or "und") == lang):
            for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall("[^ \t]+", piece)
                f.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        total = sum(n for p, n in f.items() if " " not in p)
        frequent = {p: n for p, n in f.items() if " " in p and n >= least}
        inside = Counter()
        for p, n in frequent.items():
            w = p.split(" ")
            if len(w) == 3:
                for part in (" ".join(w[:2]), " ".join(w[1:])):
                    inside[part] = max(inside[part], n)
        best = []
        for p, a in frequent.items():
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])], k) for k in range(1, len(w))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for x, y, k in cuts)
            if 100 * inside[p] < share * a:
                best.append((-score, -a, p.encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:count], 1)]
    return found


def made_up_texts(seed, n):
    draw = random.Random(seed)
    words = [a + b for a in "bcdfgklmn" for b in ("an", "or", "É", "us")]
    fixed = ["New York City", "ad hoc", "in the end", "los ángeles", "ad hoc rule"]
    rows = []
    for i in range(n):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else words[int(len(words) * draw.random() ** 2)] for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en", "en", "fr", None]), "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)))
    return rows


@pytest.mark.parametrize("count", [5, 40, 2000])
def test_phrases_equal_a_full_count(spark, count):
    rows = [*made_up_texts(count, 300), ("en", None), ("en", ""), ("xx", "one"), ("fr", "É " * 3000), *[("de", "gut so ja")] * 12]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(5)
    got = sorted(map(tuple, collocations.mine_phrases(docs, count).collect()))
    assert got == sorted(every_phrase(rows, count, 10))


def test_large_counts_stay_exact(spark):
    n = 3_000_000_000_001
    rows = spark.createDataFrame([(n, n + 1, n + 2)], "a long, l long, r long")
    assert rows.select(collocations.ratio("a", "l", "r")).first()[0] == 10**6 * n * n // ((n + 1) * (n + 2))


def test_no_texts(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
