"""Preparing and loading the eleven gallery tables from their landing rows.

``read_batch`` gives a table's distinct rows with natural keys resolved and the rules they must
pass, and ``prepare`` turns them into typed rows with surrogate keys and one violation count per
rule. ``load`` writes a prepared table to a :class:`~tessera.operators.store.TableStore` only when
every count is zero, so a bad batch writes nothing, as a constrained database would refuse it.

Repeated landing rows count once; ids run 1..n in a fixed order of the row's own values,
so a rerun on the same input gives the same rows and ids whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fit_to_limit, over_limit, parse_decimal_text, parse_iso_date, round_to_decimal
from tessera.functions.money import is_number_text
from tessera.operators.dedupe import first_per_key
from tessera.operators.ids import assign_dense_ids, checkpointed
from tessera.operators.lookup import Indexed, key_index, resolve_key
from tessera.operators.rules import Rule, count_violations, observe_violations, repeated_key_rows
from tessera.operators.store import TableStore
from tessera.sources.landing import read_landing

# Dates in the schema's CHECK clauses must be strictly after this day.
DATE_FLOOR = dt.date(2026, 1, 1)
# Roles a staffing row may carry, exactly as written.
STAFF_ROLES = ("curator", "manager", "guide")
# Length limits (characters) of the schema's varchar columns, per landing table.
TEXT_LIMITS = {
    "visitors": {"first_name": 100, "last_name": 100, "email": 150, "phone": 30},
    "employees": {"first_name": 100, "last_name": 100, "email": 150, "phone": 30, "position": 100},
    "artists": {"first_name": 100, "last_name": 100, "nationality": 100},
    "artworks": {"title": 200, "medium": 100, "dimensions": 100},
    "exhibitions": {"title": 200},
    "ticket_types": {"type_name": 50},
    "exhibition_employees": {"role": 100},
}
# Columns the schema declares NOT NULL, as landing columns.
REQUIRED = {
    "visitors": ("first_name", "last_name"),
    "artists": ("first_name", "last_name"),
    "employees": ("first_name", "last_name", "position"),
    "exhibitions": ("title", "start_date"),
    "artworks": ("title",),
    "restorations": ("artwork_title", "restoration_date", "cost"),
    "ticket_types": ("type_name", "price"),
    "exhibition_employees": ("role",),
    "tickets": ("visitor_email", "type_name", "exhibition_title", "visit_date"),
}
# Load order: parents before children.
LOAD_ORDER = (
    "artists", "artworks", "exhibitions", "employees", "visitors", "ticket_types",
    "artist_artworks", "exhibition_artworks", "exhibition_employees", "restorations", "tickets",
)
# Each table's parents (foreign keys).
PARENTS = {
    "artist_artworks": ("artists", "artworks"),
    "exhibition_artworks": ("exhibitions", "artworks"),
    "exhibition_employees": ("exhibitions", "employees"),
    "restorations": ("artworks",),
    "tickets": ("visitors", "ticket_types", "exhibitions"),
}
# Generated key of each non-bridge table.
ID_COLUMNS = {
    "artists": "artist_id", "artworks": "artwork_id", "exhibitions": "exhibition_id",
    "employees": "employee_id", "visitors": "visitor_id", "ticket_types": "ticket_type_id",
    "restorations": "restoration_id", "tickets": "ticket_id",
}
# Stored columns of every target table.
TARGET_COLUMNS = {
    "artists": ("artist_id", "first_name", "last_name", "birth_date", "death_date", "nationality", "biography"),
    "artworks": ("artwork_id", "title", "year_created", "medium", "dimensions"),
    "exhibitions": ("exhibition_id", "title", "start_date", "end_date", "description"),
    "employees": ("employee_id", "first_name", "last_name", "email", "phone", "position", "hire_date"),
    "visitors": ("visitor_id", "first_name", "last_name", "email", "phone"),
    "ticket_types": ("ticket_type_id", "type_name", "price"),
    "artist_artworks": ("artist_last_name", "artist_first_name", "artwork_title", "artist_id", "artwork_id"),
    "exhibition_artworks": ("exhibition_title", "artwork_title", "display_order", "exhibition_id", "artwork_id"),
    "exhibition_employees": ("exhibition_title", "employee_email", "role", "exhibition_id", "employee_id"),
    "restorations": ("restoration_id", "artwork_id", "restoration_date", "description", "cost"),
    "tickets": ("ticket_id", "ticket_ref", "visitor_id", "ticket_type_id", "exhibition_id", "purchase_date", "visit_date"),
}
# Columns of the loaded tickets with their types.
TICKETS_SCHEMA = ("ticket_id bigint, ticket_ref bigint, visitor_id bigint, ticket_type_id bigint, "
                  "exhibition_id bigint, purchase_date timestamp_ntz, visit_date date")
# Order of the row values that fixes each table's ids.
ID_ORDER = {
    "artists": ("last_name", "first_name", "birth_date", "death_date", "nationality", "biography"),
    "artworks": ("title", "year_created", "medium", "dimensions"),
    "exhibitions": ("start_date", "title", "end_date", "description"),
    "employees": ("last_name", "first_name", "email", "phone", "position", "hire_date"),
    "visitors": ("registered_at", "email", "first_name", "last_name", "phone"),
    "ticket_types": ("listed_at", "type_name", "price"),
    "restorations": ("artwork_title", "restoration_date", "cost", "description"),
    "tickets": ("received_at", "ticket_ref"),
}
# Order that decides which landing row of a re-sent sale is kept.
TICKET_DECIDING_ORDER = ("received_at", "visitor_email", "type_name", "exhibition_title",
                         "visit_date", "purchase_ts")


@dataclass
class Batch:
    """The distinct landing rows of one table, natural keys resolved, before they are judged.

    ``unique`` names the columns whose values, taken together, may not repeat, and ``as_stored``
    turns landing values into stored ones once the rows have their ids.
    """

    table: str
    rows: DataFrame
    rules: list[Rule]
    unique: tuple[str, ...] = ()
    as_stored: Callable[[DataFrame], DataFrame] = lambda rows: rows

    @property
    def unique_rule(self) -> str:
        return f"{self.unique[0]}_not_unique" if len(self.unique) == 1 else "pair_not_unique"

    def with_ids(self, rows: DataFrame) -> DataFrame:
        """Rows with the table's own ids (bridge tables have none), written to the checkpoint folder:
        rules, stored values and children are all computed from there."""
        return assign_dense_ids(rows, ID_ORDER[self.table], ID_COLUMNS[self.table]) if self.table in ID_COLUMNS else checkpointed(rows)


def _length_rules(table: str) -> list[Rule]:
    return [Rule(f"{c}_too_long", over_limit(c, n)) for c, n in TEXT_LIMITS.get(table, {}).items()]


def _null_rules(table: str) -> list[Rule]:
    return [Rule(f"{c}_null", F.col(c).isNull()) for c in REQUIRED.get(table, ())]


def _fit_text(df: DataFrame, table: str) -> DataFrame:
    limits = TEXT_LIMITS.get(table, {})
    return df.withColumns({c: fit_to_limit(c, n) for c, n in limits.items() if c in df.columns})


# ---------------------------------------------------------------------------- parents

# Rules beyond required values and lengths, and values that are stored in another type.
ENTITY_RULES = {
    "artists": lambda: [Rule(f"{c}_invalid", F.col(c).isNotNull() & parse_iso_date(c).isNull()) for c in ("birth_date", "death_date")],
    "exhibitions": lambda: [Rule("start_date_floor", ~(F.col("start_date") > F.lit(DATE_FLOOR)))],
    "ticket_types": lambda: [Rule("price_negative", F.col("price") < 0),
                             Rule("price_does_not_fit", F.col("price").isNotNull() & round_to_decimal("price", 8, 2).isNull())],
}
STORED_VALUES = {
    "artists": lambda: {c: parse_iso_date(c) for c in ("birth_date", "death_date")},
    "ticket_types": lambda: {"price": round_to_decimal("price", 8, 2)},
}
ENTITY_UNIQUE = {"exhibitions": "title", "employees": "email", "visitors": "email", "ticket_types": "type_name"}


def entity_batch(landing: DataFrame, table: str) -> Batch:
    """Batch of one of the six tables without parents."""
    rules = _null_rules(table) + _length_rules(table) + ENTITY_RULES.get(table, list)()
    unique = (ENTITY_UNIQUE[table],) if table in ENTITY_UNIQUE else ()
    values = STORED_VALUES.get(table, dict)()
    return Batch(table, landing.distinct(), rules, unique, lambda rows: _fit_text(rows.withColumns(values) if values else rows, table))


# ---------------------------------------------------------------------------- children

def artist_artworks_batch(credits: DataFrame, artists: DataFrame, artworks: DataFrame) -> Batch:
    """Credits by artist name and artwork title. The artist matches on last name, and on
    first name as well when the credit gives one."""
    rows = credits.distinct()
    by_last = resolve_key(rows, artists, {"artist_last_name": "last_name"}, "artist_id", "_id_last", "_n_last")
    by_full = resolve_key(by_last, artists, {"artist_last_name": "last_name", "artist_first_name": "first_name"},
                          "artist_id", "_id_full", "_n_full")
    named = F.col("artist_first_name").isNotNull()
    resolved = by_full.withColumns({
        "artist_id": F.when(named, F.col("_id_full")).otherwise(F.col("_id_last")),
        "_artist_n": F.when(named, F.col("_n_full")).otherwise(F.col("_n_last")),
    })
    resolved = resolve_key(resolved, artworks, {"artwork_title": "title"}, "artwork_id", "artwork_id", "_artwork_n")
    rules = [Rule("artist_unresolved", F.col("_artist_n") == 0),
             Rule("artist_ambiguous", F.col("_artist_n") > 1),
             Rule("artwork_unresolved", F.col("_artwork_n") == 0),
             Rule("artwork_ambiguous", F.col("_artwork_n") > 1)]
    return Batch("artist_artworks", resolved, rules, ("artist_id", "artwork_id"))


def exhibition_artworks_batch(shows: DataFrame, exhibitions: DataFrame, artworks: DataFrame) -> Batch:
    resolved = resolve_key(shows.distinct(), exhibitions, {"exhibition_title": "title"}, "exhibition_id", "exhibition_id", "_ex_n")
    resolved = resolve_key(resolved, artworks, {"artwork_title": "title"}, "artwork_id", "artwork_id", "_aw_n")
    rules = [Rule("exhibition_unresolved", F.col("_ex_n") != 1),
             Rule("artwork_unresolved", F.col("_aw_n") != 1)]
    return Batch("exhibition_artworks", resolved, rules, ("exhibition_id", "artwork_id"))


def exhibition_employees_batch(staffing: DataFrame, exhibitions: DataFrame, employees: DataFrame) -> Batch:
    resolved = resolve_key(staffing.distinct(), exhibitions, {"exhibition_title": "title"}, "exhibition_id", "exhibition_id", "_ex_n")
    resolved = resolve_key(resolved, employees, {"employee_email": "email"}, "employee_id", "employee_id", "_em_n")
    rules = [Rule("exhibition_unresolved", F.col("_ex_n") != 1),
             Rule("employee_unresolved", F.col("_em_n") != 1),
             Rule("role_null", F.col("role").isNull()),
             Rule("role_not_allowed", ~F.col("role").isin(*STAFF_ROLES)),
             Rule("role_too_long", over_limit("role", 100))]
    return Batch("exhibition_employees", resolved, rules, ("exhibition_id", "employee_id"),
                 lambda rows: _fit_text(rows, "exhibition_employees"))


def restoration_cost(cost: str | Column = "cost") -> Column:
    """Restoration cost text as decimal(10,2): NULL when not a number or not fitting."""
    return parse_decimal_text(cost, 10, 2)


def restorations_batch(restorations: DataFrame, artworks: DataFrame) -> Batch:
    resolved = resolve_key(restorations.distinct(), artworks, {"artwork_title": "title"}, "artwork_id", "artwork_id", "_aw_n")
    resolved = resolved.withColumn("_cost", restoration_cost("cost"))
    rules = [Rule("artwork_unresolved", F.col("_aw_n") != 1),
             Rule("restoration_date_floor", F.col("restoration_date").isNull()
                  | ~(F.col("restoration_date") > F.lit(DATE_FLOOR))),
             Rule("cost_not_a_number", F.col("cost").isNull() | ~is_number_text("cost")),
             Rule("cost_does_not_fit", is_number_text("cost") & F.col("_cost").isNull()),
             Rule("cost_negative", F.col("_cost") < 0)]
    return Batch("restorations", resolved, rules, as_stored=lambda rows: rows.withColumn("cost", F.col("_cost")))


def indexed_ticket_parents(visitors: DataFrame, ticket_types: DataFrame, exhibitions: DataFrame) -> list[Indexed]:
    """The parents of tickets for :func:`resolve_tickets`, their keys counted once and written to the checkpoint folder."""
    keys = ((visitors, "email", "visitor_id"), (ticket_types, "type_name", "ticket_type_id"), (exhibitions, "title", "exhibition_id"))
    return [Indexed(checkpointed(key_index(parent, [key], parent_id))) for parent, key, parent_id in keys]


def resolve_tickets(tickets: DataFrame, visitors: DataFrame | Indexed, ticket_types: DataFrame | Indexed,
                    exhibitions: DataFrame | Indexed) -> DataFrame:
    """Landing ticket rows with the three natural keys resolved and the visit date parsed."""
    r = resolve_key(tickets, visitors, {"visitor_email": "email"}, "visitor_id", "visitor_id", "_visitor_n")
    r = resolve_key(r, ticket_types, {"type_name": "type_name"}, "ticket_type_id", "ticket_type_id", "_type_n")
    r = resolve_key(r, exhibitions, {"exhibition_title": "title"}, "exhibition_id", "exhibition_id", "_exhibition_n")
    return r.withColumn("_visit", parse_iso_date("visit_date"))


def ticket_rules() -> list[Rule]:
    """The rules a ticket row must pass to be loaded (over resolved rows)."""
    return [
        Rule("visitor_unresolved", F.col("_visitor_n") == 0),
        Rule("visitor_ambiguous", F.col("_visitor_n") > 1),
        Rule("type_unresolved", F.col("_type_n") == 0),
        Rule("type_ambiguous", F.col("_type_n") > 1),
        Rule("exhibition_unresolved", F.col("_exhibition_n") == 0),
        Rule("exhibition_ambiguous", F.col("_exhibition_n") > 1),
        Rule("visit_date_invalid", F.col("_visit").isNull()),
        Rule("visit_date_too_early", ~(F.col("_visit") > F.lit(DATE_FLOOR))),
    ]


def deciding_ticket_rows(tickets: DataFrame) -> DataFrame:
    """One landing row per ticket_ref: the earliest received, ties by the other values."""
    return first_per_key(tickets, ["ticket_ref"], TICKET_DECIDING_ORDER)


def ticket_output(resolved: DataFrame, now: dt.datetime) -> DataFrame:
    """Target columns of resolved ticket rows; a missing purchase time takes ``now``."""
    # purchase_ts is sent as NULL when the box office had no clock reading: the load's
    # clock applies, as the column's default would for an omitted value.
    return resolved.withColumns({
        "purchase_date": F.coalesce(F.col("purchase_ts"), F.lit(now).cast("timestamp_ntz")),
        "visit_date": F.col("_visit"),
    })


def read_batch(table: str, landing: DataFrame, parent: Callable[[str], DataFrame], now: dt.datetime) -> Batch:
    """The batch of any table; ``parent`` gives the rows that its natural keys resolve against."""
    parents = [parent(p) for p in PARENTS.get(table, ())]
    if table == "tickets":
        sales = resolve_tickets(deciding_ticket_rows(landing), *parents)
        return Batch(table, sales, ticket_rules(), as_stored=lambda rows: ticket_output(rows, now))
    children = {"artist_artworks": artist_artworks_batch, "exhibition_artworks": exhibition_artworks_batch,
                "exhibition_employees": exhibition_employees_batch, "restorations": restorations_batch}
    return children[table](landing, *parents) if table in children else entity_batch(landing, table)


@dataclass
class Prepared:
    """A batch whose rows have their ids."""

    batch: Batch
    checked: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows as the table stores them."""
        return self.stored(self.checked)

    def stored(self, checked: DataFrame) -> DataFrame:
        return self.batch.as_stored(checked).select(*TARGET_COLUMNS[self.batch.table])

    @property
    def repeated(self) -> list[tuple[str, Column]]:
        """The number of rows with a repeated unique value, for tables that have one."""
        return [(self.batch.unique_rule, repeated_key_rows(self.checked, self.batch.unique))] if self.batch.unique else []

    @property
    def violations(self) -> DataFrame:
        """One count for each rule over the whole batch."""
        return count_violations(self.checked, self.batch.rules, self.batch.table, self.repeated)


def prepare(batch: Batch) -> Prepared:
    return Prepared(batch, batch.with_ids(batch.rows))


# ---------------------------------------------------------------------------- drivers

class Gallery:
    """Prepares the gallery tables of one landing folder on demand, each once."""

    def __init__(self, spark: SparkSession, landing_dir: str, now: dt.datetime):
        self.spark = spark
        self.landing_dir = landing_dir
        self.now = now
        self._prepared: dict[str, Prepared] = {}

    def landing(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.landing_dir, name)

    def prepared(self, name: str) -> Prepared:
        if name not in self._prepared:
            self._prepared[name] = prepare(read_batch(name, self.landing(name), self.rows, self.now))
        return self._prepared[name]

    def rows(self, name: str) -> DataFrame:
        return self.prepared(name).rows


@dataclass(frozen=True)
class Loaded:
    """What became of a load: prepared rows, violations of all rules, and whether it was stored."""

    rows: int
    violations: int
    stored: bool


def load(store: TableStore, prepared: Prepared, allowed: bool = True) -> Loaded:
    """Write a table and count its rules in the same pass; it is published only if all counts are zero
    and it is ``allowed``. The counts are stored as ``<table>_violations`` either way."""
    table, spark, counts = prepared.batch.table, store.spark, Observation()
    staged = store.stage(table, prepared.stored(observe_violations(prepared.checked, prepared.batch.rules, counts)))
    found = dict(counts.get)
    n_rows = found.pop("rows")
    # Repeated values can't be told row by row.
    found |= {name: spark.range(1).select(value).first()[0] for name, value in prepared.repeated}
    report = spark.createDataFrame([(table, rule, n) for rule, n in found.items()], "table_name string, rule string, n_violations bigint")
    stored = allowed and not any(found.values())
    store.commit({f"{table}_violations": report} | ({table: staged} if stored else {}))
    if not stored:
        store.drop(staged)
    return Loaded(n_rows, sum(found.values()), stored)
