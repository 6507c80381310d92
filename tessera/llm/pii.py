"""Personal data in texts, found with built-in column functions only.

Patterns propose spans; checksums (Luhn for cards, mod 97 for bank accounts) and number ranges
confirm them. Weak proposals start with a low score, which a word such as "phone" shortly before
them raises; only those that reach ``MIN_SCORE`` count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK, NEUTRAL = "\u0001", "\u0002"
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

# Possessive repeats and the look-behind keep the search linear on long runs without a match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PHONE_WORDS = r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|cell|telefon|teléfono|téléphone)\b"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    number = digits(value)
    # Every second digit from the right counts double; the digits of 2 x d are summed.
    own = F.reverse(number)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(own)), F.lit(0),
        lambda s, i: s + F.when(i % 2 == 1, F.substr(own, i, F.lit(1))).otherwise(F.translate(F.substr(own, i, F.lit(1)), "0123456789", "0246813579")).cast("int"))
    return F.when(F.length(number).between(13, 19), total % 10 == 0).otherwise(False)


def mod97(value: Column) -> Column:
    """The check of international bank account numbers: moved and spelt in digits, 1 modulo 97."""
    number = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(number, F.lit(5)), F.substring(number, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        n = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substr(moved, i, F.lit(1))) - 1
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str
    score: float = 1.0

    def valid(self, value: Column) -> Column:
        size = F.length(digits(value))
        return {
            "ip": lambda: F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
            "card": lambda: luhn(value),
            "phone": lambda: size.between(9, 15),
            "account": lambda: mod97(value),
        }.get(self.name, lambda: F.lit(True))()


#: In the order in which results list them; ``hint`` is a cheap test that a match needs.
KINDS = [
    Kind("email", EMAIL, "@"),
    Kind("ip", IP, "."),
    Kind("card", CARD, ""),
    Kind("phone", PHONE, "+"),
    Kind("account", ACCOUNT, ""),
    Kind("local_phone", LOCAL_PHONE, "", 0.4),
]
BASE_KINDS = [k.name for k in KINDS[:4]]


def proposals(text: Column, kind: Kind) -> Column:
    """Leftmost matches that don't overlap, with start and end in characters."""
    # Matches are put between marks and the text is cut there, so every second piece is a match.
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, NEUTRAL), kind.pattern, f"{MARK}$0{MARK}"), MARK)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), none.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (~state["match"]).alias("match"), F.when(state["match"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, lambda state: state["found"])).otherwise(none)
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none) if kind.hint else found


def confirmed(text: Column, kind: Kind) -> Column:
    """The proposals that pass the kind's check and reach the score."""

    def scored(x: Column) -> Column:
        score = F.lit(kind.score)
        if kind.score < MIN_SCORE:
            before = F.substr(text, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS)))
            score += F.when(F.regexp_like(before, F.lit(PHONE_WORDS)), 0.4).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), score.alias("score"))

    spans = F.transform(F.filter(proposals(text, kind), lambda x: kind.valid(x["value"])), scored)
    return F.filter(spans, lambda x: x["score"] >= MIN_SCORE)


def find_spans(docs: DataFrame, text_column: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``: the personal data of each text as an array of ``kind``, ``start``, ``end``
    (characters, end exclusive), ``value`` and ``score``, by kind and then by start.

    A null or empty text has none. A column named ``into`` is replaced; all others stay. Spans of
    different kinds may overlap.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumn(into, F.concat(*(confirmed(text, kind) for kind in KINDS)))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace personal data in ``text_column`` by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first. Columns and rows stay as they are; a text
    without personal data, null included, is unchanged.
    """
    found = "_personal_data"
    text = F.col(text_column)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(s: Column, x: Column) -> Column:
        gap = F.concat(s["text"], F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(x["start"] >= s["at"], gap).otherwise(s["text"]).alias("text"))

    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    clean = F.aggregate(ordered, state, step, lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1)))
    return find_spans(docs, text_column, found).withColumn(text_column, F.when(F.size(found) > 0, clean).otherwise(text)).drop(found)


def named(kind: str):
    return lambda x: x["kind"] == kind


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = find_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    place = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"].isin(BASE_KINDS))
    counts = [F.size(F.filter("spans", named(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(place(base), 256).alias("base_sha256"), place(F.col("spans")).alias("spans"))
