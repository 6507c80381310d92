"""Secrets left in texts: keys and passwords, and credentials that are told by their parts.

Some parts are too weak alone. A login name is no secret, and 40 mixed characters or an address may be
anything. Together they give access, so a weak part counts only near the parts that complete it: each
part reaches ``REACH`` characters to both sides within its paragraph, and one sweep over the parts of a
text in their order joins those within reach. Only built-in column functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import find_matches, running

REACH = 300
FAR = 1 << 30
SPAN = "struct<start:int,kind:int,end:int,value:string>"

BEFORE_VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
ASSIGN = BEFORE_VALUE + "[A-Za-z0-9+/_.=-]++"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
LOGIN = r"""(?i)(?<![a-z0-9])(?:user(?:name)?|login|client_?id|account)["']?\x20*+[:=]\x20*+["']?[a-z0-9_.@-]{3,}+"""
MIXED_KEY = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"(?<![A-Za-z0-9])(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9.-]++(?::[0-9]++)?"
PARAGRAPH_END = r"\n[ \t\r]*+\n"


@dataclass(frozen=True)
class Kind:
    """``part`` is what a span gives to a credential; a weak one ``needs`` other parts near it."""

    name: str
    pattern: str
    hint: str
    part: str
    needs: tuple[str, ...] = ()


#: In the order of results that start together; ``hint`` is a cheap test that a match needs.
KINDS = [
    Kind("assign", ASSIGN, "[:=]", "secret"),
    Kind("access", ACCESS, "AKIA", "identifier"),
    Kind("hex", HEX, "[0-9a-f]{24}", "secret"),
    Kind("login", LOGIN, "[:=]", "identifier", ("secret",)),
    Kind("mixed_key", MIXED_KEY, "[A-Za-z0-9+/]{40}", "secret", ("identifier",)),
    Kind("endpoint", ENDPOINT, "://", "endpoint", ("identifier", "secret")),
]
BASE_KINDS = [k.name for k in KINDS if not k.needs]
PARTS = ("identifier", "secret")


def numbers(test) -> list[int]:
    return [i for i, k in enumerate(KINDS) if test(k)]


def propose(text: Column, number: int, pattern: str, hint: str) -> Column:
    spans = find_matches(text, pattern)
    if pattern == ASSIGN:
        # Values under six characters are dropped after matching: nothing inside them counts instead.
        spans = F.filter(spans, lambda x: F.regexp_like(x["value"], F.lit(f"^{BEFORE_VALUE}[A-Za-z0-9+/_.=-]{{6,}}$")))
    found = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"), x["value"].alias("value")))
    return F.when(F.regexp_like(text, F.lit(hint)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def link(spans: Column) -> Column:
    """Drop weak spans without the parts they need: two sweeps tell how far the nearest part of each
    sort lies before and after. Marks of paragraph ends (kind -1) part what lies around them."""
    gives = {p: numbers(lambda k, p=p: k.part == p) for p in PARTS}
    base = numbers(lambda k: not k.needs)

    def sweep(items: Column, edge: str, nearest, start: int, fields: tuple[str, ...]) -> Column:
        """Add the edge of the nearest part of each sort that was passed on the way to a span."""
        def step(s: Column, x: Column) -> Column:
            x = x["span"]
            passed = [F.when(x["kind"] == -1, start).when(x["kind"].isin(gives[p]), nearest(s[p], x[edge])).otherwise(s[p]).alias(p) for p in PARTS]
            return F.struct(*passed, F.when(x["kind"].isin(base), nearest(s["base"], x[edge])).otherwise(s["base"]).alias("base"))

        out = lambda s, x: F.struct(x["span"].alias("span"), *(x[f].alias(f) for f in fields), s.alias(edge))
        state = "struct<identifier:int,secret:int,base:int>"
        known = "".join(f"{f}:{state}," for f in fields)
        return running(items, F.struct(*(F.lit(start).alias(p) for p in (*PARTS, "base"))), step, out, f"array<struct<span:{SPAN},{known}{edge}:{state}>>")

    ordered = F.transform(F.array_sort(spans), lambda x: F.struct(x.alias("span")))
    ahead = sweep(ordered, "end", F.greatest, -FAR, ())
    both = sweep(F.reverse(ahead), "start", F.least, FAR, ("end",))

    def complete(x: Column) -> Column:
        span = x["span"]
        near = {p: (span["start"] - x["end"][p] <= REACH) | (x["start"][p] - span["end"] <= REACH) for p in PARTS}
        kept = span["kind"].isin(base)
        for i, kind in enumerate(KINDS):
            if kind.needs:
                needed = near[kind.needs[0]]
                for p in kind.needs[1:]:
                    needed &= near[p]
                kept |= (span["kind"] == i) & needed & (x["end"]["base"] <= span["start"])
        return kept

    return F.transform(F.reverse(F.filter(both, complete)), lambda x: x["span"])


def find_credentials(docs: DataFrame, text_column: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``: the secrets of each text as an array of ``kind``, ``start``, ``end`` (characters,
    end exclusive) and ``value``, by start and then in the order of ``KINDS``.

    A null or empty text has none. A column named ``into`` is replaced; all other columns and all rows,
    repeated ones too, stay. Weak spans inside a certain one are left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    certain = F.concat(*(propose(text, i, k.pattern, k.hint) for i, k in enumerate(KINDS) if not k.needs))
    weak = F.concat(*(propose(text, i, k.pattern, k.hint) for i, k in enumerate(KINDS) if k.needs))
    others = F.struct(*(c for c in docs.columns if c != into))
    rows = docs.select(others.alias("row"), text.alias("text"), certain.alias("certain"), weak.alias("weak"))
    linked = link(F.concat("certain", "weak", propose(F.col("text"), -1, PARAGRAPH_END, "\n")))
    spans = F.when(F.size("weak") > 0, linked).otherwise(F.array_sort("certain"))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    named = F.transform(spans, lambda x: F.struct(names[x["kind"]].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
    return rows.select("row", named.alias("found")).select("row.*", F.col("found").alias(into))


def named(kind: str):
    return lambda x: x["kind"] == kind


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    docs = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    place = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"].isin(BASE_KINDS))
    counts = [F.size(F.filter("spans", named(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(place(base), 256).alias("base_sha256"), place(F.col("spans")).alias("spans"))
