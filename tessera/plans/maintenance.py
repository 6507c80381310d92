"""Upkeep of loaded gallery tables: previews, point updates, a join update, retention
purges (trial, archived or applied), guarded deletes and inserts.

Every change is computed as the table's next state and published to a
:class:`~tessera.operators.store.TableStore` only after its rules pass, so a refused change
leaves the stored table as it was. Changes read the tables as their load jobs prepare them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import round_to_decimal
from tessera.operators.changes import (
    blocked_deletes, delete_where, expired_children, preview_update, purge_expired, unless_exists,
    update_from, update_where,
)
from tessera.operators.store import TableStore
from tessera.plans import defaults
from tessera.plans.gallery import Gallery


# Exhibitions and the tables whose rows belong to one.
EXHIBITION_TABLES = ("exhibitions", "tickets", "exhibition_artworks", "exhibition_employees")


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store or TableStore.fresh(spark, label)


def _seed(store: TableStore, gallery: Gallery, tables: tuple[str, ...]) -> None:
    """Publish the prepared tables a change starts from (when the store lacks them); the
    change then reads only the store."""
    missing = {t: gallery.rows(t) for t in tables if not store.exists(t)}
    if missing:
        store.commit(missing)


def _today(spark: SparkSession) -> dt.date:
    """The current date in the session's time zone, read once."""
    return spark.range(1).select(F.current_date()).first()[0]


def _cut(text: str | None, limit: int) -> str | None:
    """``text`` as the loads store it: an excess over ``limit`` made only of spaces is cut."""
    return text[:limit] if text is not None and len(text.rstrip(" ")) <= limit else text


# ---------------------------------------------------------------------------- point updates

def update_visitor_phone(spark: SparkSession, landing_dir: str, email: str | None = None,
                         new_phone: str = defaults.NEW_PHONE, store: TableStore | None = None) -> DataFrame:
    """Set the phone of the visitors whose email equals ``email`` exactly (by default the
    address that most visitors hold, the first in order among equals).

    The affected rows are published first as ``visitors_phone_preview``. A new phone over 30
    characters is cut when its excess is only spaces and otherwise refuses the change. Returns
    every visitor after the change.
    """
    store = _store(spark, store, "visitor-phone")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), ("visitors",))
    visitors = store.read("visitors")
    if email is None:
        held = visitors.where(F.col("email").isNotNull()).groupBy("email").count()
        email = next((r["email"] for r in held.orderBy(F.desc("count"), "email").take(1)), None)
    new_phone = _cut(new_phone, 30)
    hit = F.col("email") == F.lit(email)
    store.commit({"visitors_phone_preview": visitors.where(hit)})
    refused = new_phone is not None and len(new_phone) > 30
    if not refused:
        store.commit({"visitors": update_where(visitors, {"phone": F.lit(new_phone)}, hit)})
    return store.read("visitors")


def reprice_ticket_type(spark: SparkSession, landing_dir: str, type_name: str = defaults.REPRICE_TYPE,
                        new_price: Decimal = defaults.REPRICE_PRICE, store: TableStore | None = None) -> DataFrame:
    """Set a new price on the ticket type named ``type_name`` (exact text).

    The affected row is published first as ``ticket_types_price_preview``; a negative
    or NULL price, or one not fitting decimal(8,2), refuses the change. Returns all types after.
    """
    store = _store(spark, store, "reprice")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), ("ticket_types",))
    types = store.read("ticket_types")
    hit = F.col("type_name") == F.lit(type_name)
    store.commit({"ticket_types_price_preview": types.where(hit)})
    given = F.lit(None if new_price is None else Decimal(new_price))
    price = spark.range(1).select(round_to_decimal(given, 8, 2).alias("p")).first()["p"]
    if price is not None and price >= 0:
        store.commit({"ticket_types": update_where(types, {"price": F.lit(price)}, hit)})
    return store.read("ticket_types")


def reprice_all_ticket_types(spark: SparkSession, landing_dir: str, factor: Decimal | None = defaults.REPRICE_FACTOR,
                             store: TableStore | None = None) -> DataFrame:
    """Multiply the price of every ticket type by ``factor``, rounded to 2 places, ties away
    from zero; a NULL price stays NULL.

    The whole change is refused when ``factor`` is NULL, a new price does not fit decimal(8,2)
    or a price of 0 or more would turn negative. Returns all types after.
    """
    store = _store(spark, store, "reprice-all")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), ("ticket_types",))
    types = store.read("ticket_types")
    if factor is not None:
        price = round_to_decimal(F.col("price") * F.lit(Decimal(factor)), 8, 2)
        broken = F.col("price").isNotNull() & (price.isNull() | ((F.col("price") >= 0) & (price < 0)))
        if types.where(broken).isEmpty():
            store.commit({"ticket_types": update_where(types, {"price": price})})
    return store.read("ticket_types")


# ---------------------------------------------------------------------------- join update

def _shown_in(gallery_tables: dict[str, DataFrame], title: str) -> DataFrame:
    """Bridge rows of the exhibitions titled ``title`` (selective side first)."""
    ex = gallery_tables["exhibitions"].where(F.col("title") == F.lit(title)).select("exhibition_id")
    return gallery_tables["exhibition_artworks"].join(ex, "exhibition_id").select("artwork_id")


def raised(cost: str, factor: Decimal) -> F.Column:
    """cost × factor computed exactly, rounded to 2 places ties away from zero, as decimal(10,2)."""
    return round_to_decimal(F.col(cost) * F.lit(Decimal(factor)), 10, 2)


def preview_restoration_raise(spark: SparkSession, landing_dir: str, title: str = defaults.RAISE_TITLE,
                              factor: Decimal = defaults.RAISE_FACTOR) -> DataFrame:
    """Restorations of the artworks shown in the exhibition ``title``, one row per matching
    bridge row, with current cost and the cost raised by ``factor``. Nothing changes."""
    g = Gallery(spark, landing_dir, defaults.NOW)
    shown = _shown_in({t: g.rows(t) for t in ("exhibitions", "exhibition_artworks")}, title)
    rows = (shown.join(g.rows("artworks").select("artwork_id", "title"), "artwork_id")
            .join(g.rows("restorations"), "artwork_id"))
    return preview_update(rows, {"cost": raised("cost", factor)}, F.lit(True),
                          ["restoration_id", "title", F.col("cost").alias("current_cost")]
                          )


def raise_restoration_costs(spark: SparkSession, landing_dir: str, title: str = defaults.RAISE_TITLE,
                            factor: Decimal = defaults.RAISE_FACTOR, store: TableStore | None = None) -> DataFrame:
    """Raise once each the cost of restorations whose artwork is shown in ``title``.

    The change is refused (the stored table stays) when a raised cost no longer fits
    decimal(10,2). Returns all restorations after the change.
    """
    store = _store(spark, store, "raise-costs")
    g = Gallery(spark, landing_dir, defaults.NOW)
    _seed(store, g, ("restorations", "exhibitions", "exhibition_artworks"))
    restorations = store.read("restorations")
    shown = _shown_in({t: store.read(t) for t in ("exhibitions", "exhibition_artworks")}, title)
    marked = update_from(restorations.withColumn("_new", F.col("cost")), shown, ["artwork_id"],
                         {"_new": raised("cost", factor)})
    # A raised cost that overflows turns NULL: recheck the cost rules before storing.
    overflow = marked.where(F.col("cost").isNotNull() & F.col("_new").isNull()).limit(1).count()
    if overflow == 0:
        store.commit({"restorations": marked.withColumn("cost", F.col("_new")).drop("_new")})
    return store.read("restorations")


# ---------------------------------------------------------------------------- retention

def _tickets_and_exhibitions(spark: SparkSession, landing_dir: str, now: dt.datetime):
    g = Gallery(spark, landing_dir, now)
    return g, g.rows("tickets"), g.rows("exhibitions")


def count_expired_tickets(spark: SparkSession, landing_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Tickets whose exhibition ended strictly before ``as_of`` (the purge's preview)."""
    _, tickets, exhibitions = _tickets_and_exhibitions(spark, landing_dir, defaults.NOW)
    expired = expired_children(tickets, exhibitions, "exhibition_id", "end_date", as_of)
    return expired.agg(F.count(F.lit(1)).cast("long").alias("n_expired"))


def purge_expired_tickets(spark: SparkSession, landing_dir: str, as_of: dt.date = defaults.AS_OF,
                          store: TableStore | None = None) -> DataFrame:
    """Retention delete: store and return the tickets that are not expired at ``as_of``."""
    store = _store(spark, store, "purge")
    g = Gallery(spark, landing_dir, defaults.NOW)
    _seed(store, g, ("tickets", "exhibitions"))
    kept = purge_expired(store.read("tickets"), store.read("exhibitions"), "exhibition_id", "end_date", as_of)
    store.commit({"tickets": kept})
    return store.read("tickets")


class OlderVersionsRemain(RuntimeError):
    """Erased rows are still in file sets that another process wrote; ``paths`` names them."""

    def __init__(self, paths: list[str]):
        super().__init__(f"delete these file sets, which still hold erased rows: {', '.join(paths)}")
        self.paths = paths


def erase_expired_tickets(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Retention delete that leaves no trace: expired tickets go from the live table and from every
    older stored version.

    ``as_of`` is today when not given. Returns one row for each exhibition that lost tickets, with their
    number; it is stored as ``ticket_erasures``. Older versions written by another process are never
    deleted here: :class:`OlderVersionsRemain` names them once the live table is clean.
    """
    store = _store(spark, store, "erase")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), ("tickets", "exhibitions"))
    as_of = as_of or _today(spark)
    expired = store.read("exhibitions").where(F.col("end_date") < F.lit(as_of)).select("exhibition_id", "title", "end_date")
    removed = store.read("tickets").groupBy("exhibition_id").agg(F.count(F.lit(1)).alias("removed"))
    store.commit({"ticket_erasures": expired.join(removed, "exhibition_id").withColumn("as_of", F.lit(as_of))})
    if remaining := store.erase("tickets", expired.select("exhibition_id")):
        raise OlderVersionsRemain(remaining)
    return store.read("ticket_erasures")


def dry_run_ticket_purge(spark: SparkSession, landing_dir: str, as_of: dt.date = defaults.AS_OF,
                         store: TableStore | None = None) -> DataFrame:
    """The purge measured without being kept: rows before, after, removed and added."""
    store = _store(spark, store, "dry-run")
    g = Gallery(spark, landing_dir, defaults.NOW)
    _seed(store, g, ("tickets", "exhibitions"))
    # A purge only removes rows, so it is enough to count the tickets by what happens to them.
    expired = store.read("exhibitions").where(F.col("end_date") < F.lit(as_of)).select(
        "exhibition_id", F.lit(True).alias("_expired")).distinct()
    return store.read("tickets").select("exhibition_id").join(expired, "exhibition_id", "left").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_expired").isNull()).alias("rows_after"),
        F.count_if("_expired").alias("removed"), F.lit(0).cast("long").alias("added"))


def archive_expired_tickets(spark: SparkSession, landing_dir: str, as_of: dt.date = defaults.AS_OF,
                            store: TableStore | None = None) -> DataFrame:
    """Copy expired tickets to ``ticket_archive`` and remove them from ``tickets`` in one
    commit (both or neither). A ticket already archived is not archived again."""
    store = _store(spark, store, "archive")
    g = Gallery(spark, landing_dir, defaults.NOW)
    _seed(store, g, ("tickets", "exhibitions"))
    live, exhibitions = store.read("tickets"), store.read("exhibitions")
    expired = expired_children(live, exhibitions, "exhibition_id", "end_date", as_of).withColumn(
        "archived_as_of", F.lit(as_of))
    archive = store.read_or_empty("ticket_archive", expired.schema)
    new_rows = expired.join(archive.select("ticket_id"), "ticket_id", "left_anti").select(*expired.columns)
    kept = purge_expired(live, exhibitions, "exhibition_id", "end_date", as_of)
    store.commit({"ticket_archive": new_rows, "tickets": kept}, append=("ticket_archive",))
    return store.read("ticket_archive")


def archive_ended_exhibitions(spark: SparkSession, landing_dir: str, as_of: dt.date | None = None,
                              store: TableStore | None = None) -> DataFrame:
    """Retire exhibitions that ended before ``as_of`` (today when not given), with their tickets,
    shown artworks and staff.

    Their rows move to ``<table>_archive`` in one commit: all of them or, if a row that stays would lose
    its exhibition, none. Returns one row for each retired exhibition with the number of its rows, also
    stored as ``exhibition_retirements``.
    """
    store = _store(spark, store, "retire")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), EXHIBITION_TABLES)
    as_of = as_of or _today(spark)
    ended = store.read("exhibitions").where(F.col("end_date") < F.lit(as_of))
    key, staged = ended.select("exhibition_id"), {}
    for table in EXHIBITION_TABLES:
        rows = store.read(table)
        staged[f"{table}_archive"] = store.stage(f"{table}_archive", rows.join(key, "exhibition_id", "left_semi").select(*rows.columns))
        staged[table] = store.stage(table, rows.join(key, "exhibition_id", "left_anti").select(*rows.columns))
    written = lambda table: spark.read.schema(staged[table].schema).parquet(staged[table].path)
    report = ended.select("exhibition_id", "title", "end_date")
    for table, count in zip(EXHIBITION_TABLES[1:], ("n_tickets", "n_artworks", "n_staff"), strict=True):
        if not written(table).dropna(subset=["exhibition_id"]).join(written("exhibitions"), "exhibition_id", "left_anti").isEmpty():
            for rows in staged.values():
                store.drop(rows)
            raise ValueError(f"{table} would keep rows without their exhibition")
        moved = written(f"{table}_archive").groupBy("exhibition_id").agg(F.count(F.lit(1)).alias(count))
        report = report.join(moved, "exhibition_id", "left")
    report = report.na.fill(0, ["n_tickets", "n_artworks", "n_staff"]).withColumn("as_of", F.lit(as_of))
    store.commit(staged | {"exhibition_retirements": report}, append=[f"{table}_archive" for table in EXHIBITION_TABLES])
    return store.read("exhibition_retirements")


def check_exhibition_delete_restrict(spark: SparkSession, landing_dir: str,
                                     as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Exhibitions due for deletion (ended before ``as_of``) that children still refer to,
    so deleting them would be refused: one row per exhibition and child table."""
    g = Gallery(spark, landing_dir, defaults.NOW)
    due = g.rows("exhibitions").where(F.col("end_date") < F.lit(as_of))
    children = {t: g.rows(t) for t in ("tickets", "exhibition_artworks", "exhibition_employees")}
    return blocked_deletes(due, "exhibition_id", children)


# ---------------------------------------------------------------------------- guarded insert/delete

def add_ticket_type_returning(spark: SparkSession, landing_dir: str, name: str = defaults.NEW_TYPE_NAME,
                              price: Decimal = defaults.NEW_TYPE_PRICE, store: TableStore | None = None) -> DataFrame:
    """Insert one ticket type with the next id and return the inserted row (no row when the
    insert is refused: NULL, too long or repeated name; NULL, negative or too large price).
    A name that is too long only by spaces at its end is cut."""
    name = _cut(name, 50)
    store = _store(spark, store, "add-type")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), ("ticket_types",))
    types = store.read("ticket_types")
    row = spark.createDataFrame([(name, Decimal(price) if price is not None else None)],
                                "type_name string, price decimal(38,10)")
    candidate = row.select("type_name", round_to_decimal("price", 8, 2).alias("price"))
    next_id = types.agg(F.coalesce(F.max("ticket_type_id"), F.lit(0)) + 1).scalar()
    new = candidate.select(next_id.cast("long").alias("ticket_type_id"), "type_name", "price")
    ok = new.where(F.col("type_name").isNotNull() & (F.length("type_name") <= 50) & F.col("price").isNotNull()
                   & (F.col("price") >= 0)).join(types.select("type_name"), "type_name", "left_anti")
    inserted = ok.select("ticket_type_id", "type_name", "price").persist()
    if inserted.count() == 1:
        store.commit({"ticket_types": inserted, "ticket_types_inserted": inserted}, append=("ticket_types",))
        inserted.unpersist()
        return store.read("ticket_types_inserted")
    return inserted.limit(0)


def delete_latest_ticket_type(spark: SparkSession, landing_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delete the ticket type with the highest id unless a ticket still uses it; returns the
    remaining types."""
    store = _store(spark, store, "delete-type")
    _seed(store, Gallery(spark, landing_dir, defaults.NOW), ("ticket_types", "tickets"))
    types, tickets = store.read("ticket_types"), store.read("tickets")
    top = types.agg(F.max("ticket_type_id")).scalar()
    # The doomed row, only while no ticket refers to it (the foreign key restricts the delete).
    doomed = unless_exists(types.where(F.col("ticket_type_id") == top), tickets, F.col("ticket_type_id") == top)
    if doomed.limit(1).count() > 0:
        store.commit({"ticket_types": delete_where(types, F.col("ticket_type_id") == top)})
    return store.read("ticket_types")
