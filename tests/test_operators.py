import random

from pyspark.sql import functions as F
from tessera.operators.dedupe import first_per_key
from tessera.operators.ids import assign_dense_ids
from tessera.operators.lookup import resolve_key
from tessera.operators.rules import Rule, broken_rules, count_violations


def test_dense_ids_do_not_depend_on_partitioning_or_buckets(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "ç"]), i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, v int")
    expected = {k: i + 1 for i, (g, k, v) in enumerate(sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1])))}
    for parts, per_bucket in ((1, 10_000), (7, 100), (3, 7)):
        got = assign_dense_ids(df.repartition(parts), ["g", "k"], "id", partitions=per_bucket)
        ids = {r.k: r.id for r in got.collect()}
        assert ids == expected, (parts, per_bucket)


def test_dense_ids_start_and_refuse_supplied_keys(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    assert [r.id for r in assign_dense_ids(df, ["k"], "id", start=10).orderBy("k").collect()] == [10, 11, 12]
    try:
        assign_dense_ids(df.withColumn("id", F.lit(1)), ["k"], "id")
        raise AssertionError("a batch bringing its own key must be refused")
    except ValueError:
        pass


def test_first_per_key_takes_earliest_then_nulls_first(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, None), (1, 6, "a"), (2, 1, "z")], "k int, t int, x string")
    got = {r.k: (r.t, r.x) for r in first_per_key(df, ["k"], ["t", "x"]).collect()}
    assert got == {1: (5, None), 2: (1, "z")}


def test_lookup_miss_null_and_ambiguity(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "pid long, name string")
    rows = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("A",)], "ref string")
    got = {r.ref: (r.pid, r.n) for r in resolve_key(rows, parent, {"ref": "name"}, "pid", "pid", "n").collect()}
    assert got == {"a": (1, 1), "b": (None, 2), "c": (None, 0), None: (None, 0), "A": (None, 0)}


def test_rule_counts_and_names(spark):
    df = spark.createDataFrame([(1, None), (-1, "x"), (None, "y")], "a int, b string")
    rules = [Rule("a_negative", F.col("a") < 0), Rule("b_null", F.col("b").isNull())]
    counts = {r.rule: r.n_violations for r in count_violations(df, rules, "t").collect()}
    assert counts == {"a_negative": 1, "b_null": 1}
    names = sorted(tuple(r[0]) for r in df.select(broken_rules(rules)).collect())
    assert names == [(), ("a_negative",), ("b_null",)]


def test_dense_ids_bucketed_on_gallery_orders(spark, data_dir):
    """The sampled-bucket path (the one that runs on large tables) numbers the gallery
    tables exactly like one ordered pass, for timestamp, date, int and text keys."""
    from tessera.plans.gallery import ID_ORDER
    folder = f"{data_dir}/sf0.01"
    for table in ("visitors", "exhibitions", "artworks", "ticket_types", "restorations", "artists"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet").distinct().repartition(5)
        whole = {tuple(r[:-1]): r[-1] for r in assign_dense_ids(rows, ID_ORDER[table], "id").collect()}
        split = {tuple(r[:-1]): r[-1] for r in
                 assign_dense_ids(rows, ID_ORDER[table], "id", partitions=25).collect()}
        assert whole == split, table
        assert sorted(whole.values()) == list(range(1, len(whole) + 1))
