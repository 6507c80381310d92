from decimal import Decimal

from tessera.functions import fit_to_limit, over_limit, parse_decimal_text, parse_iso_date
from tessera.functions.money import is_number_text


def test_iso_dates_are_strict(spark):
    cases = ["2026-02-28", "1452-04-15", "2026-02-30", "2026-1-05", "1606/07/15", "1606", "",
             " 2026-02-28", "2026-05", "17.07.1252", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_iso_date("t").alias("d")).collect()}
    assert str(got["2026-02-28"]) == "2026-02-28"
    assert str(got["1452-04-15"]) == "1452-04-15"
    assert all(got[c] is None for c in cases if c not in ("2026-02-28", "1452-04-15"))


def test_money_text(spark):
    cases = {"99999999.995": None, "99999999.994": Decimal("99999999.99"), "1e5": Decimal("100000.00"),
             " 43500": Decimal("43500.00"), "0.015": Decimal("0.02"), "-0.015": Decimal("-0.02"),
             "1250.375": Decimal("1250.38"), "12 500,00": None, "n/a": None, "": None, "-250.00": Decimal("-250.00")}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.v for r in df.select("c", parse_decimal_text("c", 10, 2).alias("v")).collect()}
    assert got == cases
    nums = {r.c: r.n for r in df.select("c", is_number_text("c").alias("n")).collect()}
    assert nums["99999999.995"] and not nums["12 500,00"] and not nums[""] and not nums["n/a"]


def test_length_limits(spark):
    # n multi-byte characters pass; excess made of spaces passes and is cut; n + 1 letters fail
    rows = [("ж" * 5,), ("abcde   ",), ("abcdef",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(
        "s", over_limit("s", 5).alias("over"), fit_to_limit("s", 5).alias("stored"))
    got = {r.s: (r.over, r.stored) for r in df.collect()}
    assert got["ж" * 5] == (False, "ж" * 5)
    assert got["abcde   "] == (False, "abcde")
    assert got["abcdef"] == (True, "abcdef")
    assert got[None] == (False, None)


def test_uplift_rounds_half_away_from_zero(spark):
    from tessera.plans.maintenance import raised
    df = spark.createDataFrame([(Decimal("0.15"),), (Decimal("-0.15"),)], "cost decimal(10,2)")
    got = sorted(r[0] for r in df.select(raised("cost", Decimal("1.10"))).collect())
    assert got == [Decimal("-0.17"), Decimal("0.17")]
