"""Neighbours, leaks and near copies against brute force; all texts and vectors are made up for the test."""

from collections import Counter

import numpy as np
import pytest

from tessera.llm import leaks, near_copies, neighbours

WORDS = [f"w{i}" for i in range(400)]


def test_neighbours_reach_the_recall(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, size=(3000, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 24, "x"), (5040, [float("nan")] + [1.0] * 23, "x"), (5060, [None] + [1.0] * 23, "x"), (5080, [1.0, 2.0], "x"), (None, [1.0] * 24, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part string")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), block=900, query_block=60).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by.setdefault(r.query_id, []).append(r)
    assert set(by) == set(range(0, 3000, 20))
    hits = 0
    for q, found in by.items():
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(3000), -score.round(9))) if i != q][:20]
        assert [r.rank for r in found] == list(range(1, 21))
        assert np.allclose([r.score for r in found], [score[r.vec_id] for r in found])
        hits += len({r.vec_id for r in found} & set(order))
    assert hits / (20 * len(by)) >= 0.9
    assert neighbours.nearest(table.limit(0), table).count() == 0
    assert neighbours.nearest(table.where("vec_id in (0, 1, 5080)"), table.where("vec_id = 0")).count() == 1


def test_few_long_vectors_do_not_hide_neighbours(spark):
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[:3] *= [[6], [10], [30]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = range(50, 8000, 100)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 100 = 50")).collect()}
    hits = sum((q, int(i)) in found for q in asked for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20])
    assert hits / (20 * len(asked)) >= 0.9


def test_leaked_items_are_found(spark):
    draw = np.random.default_rng(4)
    items = [" ".join(draw.choice(WORDS, n)) for n in (15, 30, 45, 59)]
    filler = lambda n: " ".join(draw.choice(WORDS, n))
    changed = items[3].split()
    changed[0] = "other"
    docs = [
        (1, f"{filler(50)} {items[0]} {filler(20)}"), (2, items[1].upper()), (3, filler(3000) + "\n" + items[2]), (4, filler(500)),
        (5, " ".join(changed)), (6, " ".join(items[3].split()[:20])), (7, None), (8, ""), (9, f"{items[0]} {filler(9)} {items[1]}"), (10, "two words"),
    ]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaks string")
    listed = spark.createDataFrame([*enumerate(items), (9, "two words"), (10, None), (None, "x"), (11, " \n")], "item_id long, text string")
    for per_pass in (2, 100):
        found = {r.doc_id: [x.item_id for x in r.leaks] for r in leaks.find_leaks(table, listed, items_a_pass=per_pass).collect()}
        assert found == {1: [0], 2: [1], 3: [2], 4: [], 5: [3], 6: [], 7: [], 8: [], 9: [0, 1], 10: [9]}
    kept = leaks.drop_leaked(table, listed)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {4, 6, 7, 8}
    assert leaks.find_leaks(table, listed.limit(0)).where("size(leaks) > 0").count() == 0


def test_trimmed_and_edited_items_are_found(spark):
    draw = np.random.default_rng(10)
    filler = lambda n: [f"f{i}" for i in draw.integers(0, 10**6, n)]
    items = [[f"i{i}" for i in draw.integers(0, 10**6, 59)] for _ in range(60)]
    docs, expected = [], {}
    for i, item in enumerate(items):
        # 55 shingles: 48 words hold 44 of them, a changed word inside costs five, 47 words hold 43.
        for words, share in ((item[:48], 44), (item[11:], 44), ([*item[:20], "new", *item[21:]], 50), ([*item[:20], "new", *item[21:40], "new", *item[41:]], 45), (item[:47], 43)):
            expected[len(docs)] = [(i, share / 55)] if share >= 44 else []
            docs.append(" ".join(filler(30) + words + filler(70)))
    table = spark.createDataFrame([*enumerate(docs)], "doc_id long, text string")
    listed = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {r.doc_id: [(x.item_id, x.similarity) for x in r.leaks] for r in leaks.find_leaks(table, listed).collect()} == expected


def counted(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def probability_jaccard(a, b):
    total = 0.0
    for s in a.keys() & b.keys():
        total += 1 / sum(max(a[t] / a[s], b[t] / b[s]) for t in a.keys() | b.keys())
    return total


def test_groups_of_near_copies(spark):
    draw = np.random.default_rng(5)
    docs = []
    for _ in range(12):
        base = list(draw.choice(WORDS, 150))
        for _ in range(6):
            words = list(base)
            for at in draw.integers(0, 150, draw.integers(0, 5)):
                words[at] = str(draw.choice(WORDS))
            docs.append(" ".join(words))
    docs += [docs[0], docs[0], "one two", "one two", "One  two", "", "", None, None, "line again and again now " * 30, "line again and again now " * 31]
    order = draw.permutation(len(docs))
    rows = [(int(i), docs[k], "x") for i, k in enumerate(order)]
    table = spark.createDataFrame([*rows, (None, docs[0], "x")], "doc_id long, text string, first string")
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [counted(t) if (t or "").split() else None for _, t, _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and probability_jaccard(sets[i], sets[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: r.group_id for r in near_copies.group_copies(table).collect()}
    assert got == {i: find(i) for i in range(len(rows))} | {None: None}
    kept = near_copies.keep_one_of_each(table)
    assert kept.columns == table.columns and kept.count() == len({find(i) for i in range(len(rows))}) + 1


def test_near_copies_among_pages_of_one_template(spark):
    draw = np.random.default_rng(8)
    template, texts = list(draw.choice(WORDS, 300)), []
    own = lambda n: [f"p{i}" for i in draw.integers(0, 10**9, n)]
    for _ in range(500):
        texts.append(template + own(int(draw.integers(42, 60))))
    for _ in range(100):
        page = template + own(50)
        texts += [page, page[:-10] + own(10)]
    order = draw.permutation(len(texts))
    table = spark.createDataFrame([(int(i), " ".join(texts[k])) for i, k in enumerate(order)], "doc_id long, text string")
    place = np.argsort(order)
    expected = {int(i): int(i) for i in place[:500]}
    for i, j in place[500:].reshape(-1, 2).tolist():
        expected[i] = expected[j] = min(i, j)
    assert {r.doc_id: r.group_id for r in near_copies.group_copies(table).collect()} == expected


def test_rarest_shingles_bound_the_similarity():
    draw = np.random.default_rng(9)
    seen = draw.integers(0, 5, 1 << near_copies.SLOT_BITS)
    for _ in range(200):
        value = draw.integers(1, 2**63, 30, dtype=np.uint64)
        a, b = (np.sort(draw.choice(30, 26, replace=False)) for _ in range(2))
        x, y = draw.integers(1, 4, 26), draw.integers(1, 4, 26)
        order = np.argsort(value)
        value = value[order]
        found, doc, odds = near_copies.rarest_first(np.concatenate((value[a], value[b])), np.repeat([0, 1], 26), np.concatenate((x, y)), seen, np.inf)
        one, other = (dict(zip(found[doc == i].tolist(), odds[doc == i].tolist(), strict=True)) for i in (0, 1))
        bound = max(1 / (1 + one[v] + other[v]) for v in one.keys() & other.keys())
        assert near_copies.similarity(value[a], x, value[b], y) <= bound + 1e-9


def test_no_documents(spark):
    assert near_copies.group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.8, 0.95])
def test_registers_estimate_the_similarity(share):
    draw = np.random.default_rng(6)
    common, left, right = (draw.integers(1, 2**63, n, dtype=np.uint64) for n in (int(2000 * share), 1000 - int(1000 * share), 1000 - int(1000 * share)))
    a, b = np.concatenate((common, left)), np.concatenate((common, right))
    own = near_copies.signatures(np.concatenate((a, b)), np.repeat([0, 1], [len(a), len(b)]), np.ones(len(a) + len(b)), 2)
    assert abs((own[0] == own[1]).mean() - len(common) / (len(common) + len(left) + len(right))) < 0.2
