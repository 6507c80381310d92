"""Load jobs of the gallery tables, each runnable on a landing folder.

``load_<table>(spark, landing_dir)`` prepares the table (and the parents it resolves
against), counts every rule over the whole batch, stores the counts as
``<table>_violations``, stores the table only when all counts are zero, and returns the
prepared rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.changes import truncate_cascade
from tessera.operators.ids import assign_dense_ids, checkpointed
from tessera.operators.lookup import resolve_key
from tessera.operators.rules import Rule, broken_rules, count_violations
from tessera.operators.store import TableStore
from tessera.plans import defaults
from tessera.plans.gallery import (
    ID_COLUMNS, LOAD_ORDER, PARENTS, TARGET_COLUMNS, TICKETS_SCHEMA, Gallery, Loaded, deciding_ticket_rows, load,
    resolve_tickets, ticket_output, ticket_rules,
)
from tessera.sources.landing import LANDING_TABLES, read_landing


def _load_one(spark: SparkSession, landing_dir: str, table: str, now: dt.datetime,
              store: TableStore | None) -> DataFrame:
    gallery = Gallery(spark, landing_dir, now)
    prepared = gallery.prepared(table)
    load(store or TableStore.fresh(spark, f"load-{table}"), prepared)
    return prepared.rows


def load_artists(spark, landing_dir, store=None):
    """Artists with ids in name order; ISO date text parsed strictly."""
    return _load_one(spark, landing_dir, "artists", defaults.NOW, store)


def load_artworks(spark, landing_dir, store=None):
    """Artworks with ids in title order; titles may repeat."""
    return _load_one(spark, landing_dir, "artworks", defaults.NOW, store)


def load_exhibitions(spark, landing_dir, store=None):
    """Exhibitions with ids in start-date order; unique titles, start after the floor."""
    return _load_one(spark, landing_dir, "exhibitions", defaults.NOW, store)


def load_employees(spark, landing_dir, store=None):
    """Employees with ids in name order; unique non-NULL emails."""
    return _load_one(spark, landing_dir, "employees", defaults.NOW, store)


def load_visitors(spark, landing_dir, store=None):
    """Visitors with ids in registration order; unique non-NULL emails."""
    return _load_one(spark, landing_dir, "visitors", defaults.NOW, store)


def load_ticket_types(spark, landing_dir, store=None):
    """Ticket types with ids in listing order; price as decimal(8,2), not negative."""
    return _load_one(spark, landing_dir, "ticket_types", defaults.NOW, store)


def load_artist_artworks(spark, landing_dir, store=None):
    """Artist credits with both natural keys resolved to ids."""
    return _load_one(spark, landing_dir, "artist_artworks", defaults.NOW, store)


def load_exhibition_artworks(spark, landing_dir, store=None):
    """Artworks shown in exhibitions, titles resolved to ids, display order carried."""
    return _load_one(spark, landing_dir, "exhibition_artworks", defaults.NOW, store)


def load_exhibition_employees(spark, landing_dir, store=None):
    """Exhibition staffing, titles and emails resolved to ids, roles checked."""
    return _load_one(spark, landing_dir, "exhibition_employees", defaults.NOW, store)


def load_restorations(spark, landing_dir, store=None):
    """Restorations with artwork ids and money text parsed to decimal(10,2)."""
    return _load_one(spark, landing_dir, "restorations", defaults.NOW, store)


def load_tickets(spark, landing_dir, now=defaults.NOW, store=None):
    """Ticket sales: re-sent sales deduplicated, three keys resolved, purchase time defaulted."""
    return _load_one(spark, landing_dir, "tickets", now, store)


def full_reload_gallery(spark: SparkSession, landing_dir: str, now: dt.datetime = defaults.NOW,
                        store: TableStore | None = None) -> DataFrame:
    """Empty all eleven tables, then reload them parents first.

    A table is written only when its own rule counts are all zero and every parent it
    references was written. Returns one row per table: landing_rows (prepared rows),
    violations (sum of rule counts) and written_rows.
    """
    store = store or TableStore.fresh(spark, "full-reload")
    gallery = Gallery(spark, landing_dir, now)
    schemas = {t: gallery.rows(t).schema for t in LOAD_ORDER}
    store.commit({t: schemas[t] for t in LOAD_ORDER},
                 meta={"next_id": {t: 1 for t in ID_COLUMNS}})
    done: dict[str, Loaded] = {}
    for table in LOAD_ORDER:
        parents_stored = all(done[p].stored for p in PARENTS.get(table, ()))
        done[table] = load(store, gallery.prepared(table), parents_stored)
    report = [(table, r.rows, r.violations, r.rows if r.stored else 0) for table, r in done.items()]
    return spark.createDataFrame(report, "table_name string, landing_rows bigint, violations bigint, "
                                         "written_rows bigint")


def truncate_artworks_cascade(spark: SparkSession, landing_dir: str, store: TableStore | None = None) -> DataFrame:
    """Truncate artworks and every table that depends on it, restarting their ids.

    Reports each gallery table's row count afterwards and the id its next row would get.
    """
    store = store or TableStore.fresh(spark, "truncate")
    gallery = Gallery(spark, landing_dir, defaults.NOW)
    state = {t: gallery.rows(t) for t in LOAD_ORDER}
    store.commit(state)
    emptied = truncate_cascade("artworks", PARENTS)
    store.commit({t: state[t].schema for t in emptied})
    parts = []
    for table in LOAD_ORDER:
        df = store.read(table)
        id_col = ID_COLUMNS.get(table)
        if table == "tickets":
            rows = F.count_distinct("ticket_ref")
        else:
            rows = F.count(F.lit(1))
        if id_col is None:
            next_id = F.lit(None).cast("long")
        elif table in emptied:
            next_id = F.lit(1).cast("long")
        else:
            next_id = F.coalesce(F.max(id_col), F.lit(0)).cast("long") + 1
        parts.append(df.agg(F.lit(table).alias("table_name"), rows.cast("long").alias("rows_after"),
                            next_id.alias("next_id")))
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of every landing table, repeats and rows with NULLs included."""
    parts = [read_landing(spark, landing_dir, t).agg(F.lit(t).alias("table_name"),
                                                     F.count(F.lit(1)).cast("long").alias("n_rows"))
             for t in LANDING_TABLES]
    return reduce(DataFrame.unionByName, parts)


def assign_ticket_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dense ticket ids 1..n in arrival order of each sale's deciding row."""
    sales = deciding_ticket_rows(read_landing(spark, landing_dir, "tickets")).select("ticket_ref", "received_at")
    return assign_dense_ids(sales, ["received_at", "ticket_ref"], "ticket_id")


def resolve_artist_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each credited artist name with its artist id (exactly one match) and match count."""
    gallery = Gallery(spark, landing_dir, defaults.NOW)
    artists = gallery.rows("artists")
    names = read_landing(spark, landing_dir, "artist_artworks").select("artist_last_name", "artist_first_name").distinct()
    by_last = resolve_key(names, artists, {"artist_last_name": "last_name"}, "artist_id", "_id1", "_n1")
    by_full = resolve_key(by_last, artists, {"artist_last_name": "last_name", "artist_first_name": "first_name"},
                          "artist_id", "_id2", "_n2")
    named = F.col("artist_first_name").isNotNull()
    return by_full.select("artist_last_name", "artist_first_name",
                          F.when(named, F.col("_id2")).otherwise(F.col("_id1")).alias("artist_id"),
                          F.when(named, F.col("_n2")).otherwise(F.col("_n1")).alias("n_matches"))


def _resolved_landing_tickets(gallery: Gallery) -> DataFrame:
    return resolve_tickets(gallery.landing("tickets"), gallery.rows("visitors"),
                           gallery.rows("ticket_types"), gallery.rows("exhibitions"))


def quarantine_bad_tickets(spark: SparkSession, landing_dir: str, now: dt.datetime = defaults.NOW,
                           store: TableStore | None = None) -> DataFrame:
    """Split landing tickets: rows that break a load rule go to a quarantine with the rule
    names; the loadable sales go to the tickets table. Returns the quarantine."""
    store = store or TableStore.fresh(spark, "quarantine")
    gallery = Gallery(spark, landing_dir, now)
    rules = ticket_rules()
    checked = _resolved_landing_tickets(gallery).withColumn("rules", broken_rules(rules)).persist()
    bad = checked.where(F.size("rules") > 0).select("ticket_ref", "received_at", "rules")
    # Passing rows already carry their resolved ids; the deciding row per sale is picked
    # among them by the landing values, as the load does.
    good = checked.where(F.size("rules") == 0).drop("rules")
    resolved = deciding_ticket_rows(good).persist()
    loaded = ticket_output(assign_dense_ids(resolved, ["received_at", "ticket_ref"], "ticket_id"), now)
    store.commit({"tickets": loaded.select(*TARGET_COLUMNS["tickets"]), "ticket_quarantine": bad})
    checked.unpersist()
    resolved.unpersist()
    return store.read("ticket_quarantine")


def validate_ticket_batch(spark: SparkSession, landing_dir: str, now: dt.datetime = defaults.NOW,
                          store: TableStore | None = None) -> DataFrame:
    """One count per ticket rule over the batch, plus whether it may be written.

    Besides the load rules, a kept sale whose ticket_ref is already among the loaded
    tickets of ``store`` is a violation. The ``write`` row is 0 when all counts are 0.
    """
    gallery = Gallery(spark, landing_dir, now)
    sales = resolve_tickets(deciding_ticket_rows(gallery.landing("tickets")), gallery.rows("visitors"),
                            gallery.rows("ticket_types"), gallery.rows("exhibitions"))
    store = store or TableStore.fresh(spark, "validate")
    loaded = store.read_or_empty("tickets", spark.createDataFrame(
        [], "ticket_id bigint, ticket_ref bigint").schema).select("ticket_ref").distinct()
    flagged = sales.join(loaded.withColumn("_loaded", F.lit(True)), "ticket_ref", "left")
    rules = ticket_rules() + [Rule("ticket_ref_already_loaded", F.col("_loaded"))]
    counts = checkpointed(count_violations(flagged, rules, "tickets"))
    write = counts.agg(F.lit("tickets").alias("table_name"), F.lit("write").alias("rule"),
                       F.when(F.max("n_violations") > 0, 1).otherwise(0).cast("long").alias("n_violations"))
    return counts.unionByName(write)


def load_tickets_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Why a ticket load is refused: for each load rule, the number of sales that break it."""
    gallery = Gallery(spark, landing_dir, defaults.NOW)
    sales = resolve_tickets(deciding_ticket_rows(gallery.landing("tickets")), gallery.rows("visitors"),
                            gallery.rows("ticket_types"), gallery.rows("exhibitions"))
    return count_violations(sales, ticket_rules(), "tickets").select("rule", "n_violations")


def repair_ticket_keys(spark: SparkSession, landing_dir: str, store: TableStore | None = None) -> DataFrame:
    """Repair ticket keys that miss their parent only by case or outer spaces.

    Returns every distinct value that equals no parent's, with the number of parent values alike
    to it and, when there is exactly one, that value. All landing tickets are stored as
    ``repaired_tickets``, with those values put in.
    """
    store = store or TableStore.fresh(spark, "repair-keys")
    tickets = read_landing(spark, landing_dir, "tickets")
    repaired, reports = tickets, []
    for key, parent, column in (("visitor_email", "visitors", "email"), ("type_name", "ticket_types", "type_name"),
                                ("exhibition_title", "exhibitions", "title")):
        known = read_landing(spark, landing_dir, parent).select(F.col(column).alias("value")).dropna().distinct()
        alike = known.groupBy(F.lower(F.trim("value")).alias("_form")).agg(
            F.count(F.lit(1)).alias("n_alike"), F.min("value").alias("_only"))
        used = tickets.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        misses = used.join(known, "value", "left_anti").withColumn("_form", F.lower(F.trim("value")))
        reports.append(misses.join(alike, "_form", "left").select(
            F.lit(key).alias("key_name"), "value", F.coalesce("n_alike", F.lit(0)).cast("long").alias("n_alike"),
            F.when(F.col("n_alike") == 1, F.col("_only")).alias("repaired_value"), "n_rows"))
    store.commit({"ticket_key_misses": reduce(DataFrame.unionByName, reports)})
    report = store.read("ticket_key_misses")
    for key in ("visitor_email", "type_name", "exhibition_title"):
        fixes = report.where((F.col("key_name") == key) & F.col("repaired_value").isNotNull()).select(
            F.col("value").alias(key), "repaired_value")
        repaired = repaired.join(fixes, key, "left").withColumn(key, F.coalesce("repaired_value", key)).drop("repaired_value")
    store.commit({"repaired_tickets": repaired.select(*tickets.columns)})
    return report


def visitor_contact_history(spark: SparkSession, landing_dir: str, store: TableStore | None = None) -> DataFrame:
    """Periods in which each visitor address had the same name and phone, from its repeated
    registrations. The latest period of each address is stored as ``visitor_contacts``.

    Of registrations at the same instant, the last by name and phone counts. Rows without an
    address are left out.
    """
    store = store or TableStore.fresh(spark, "visitor-contacts")
    details = ["first_name", "last_name", "phone"]
    rows = (read_landing(spark, landing_dir, "visitors").where(F.col("email").isNotNull())
            .groupBy("email", "registered_at").agg(F.max(F.struct(*details)).alias("d")))
    timeline = Window.partitionBy("email").orderBy("registered_at")
    opening = rows.withColumn("_before", F.lag("d").over(timeline)).where(~F.col("d").eqNullSafe(F.col("_before")))
    periods = opening.select("email", *[F.col("d")[c].alias(c) for c in details], F.col("registered_at").alias("valid_from"),
                             F.lead("registered_at").over(timeline).alias("valid_to"))
    store.commit({"visitor_contact_history": periods})
    history = store.read("visitor_contact_history")
    store.commit({"visitor_contacts": history.where(F.col("valid_to").isNull()).drop("valid_to")})
    return history


def monthly_cutoffs(tickets: DataFrame) -> list[dt.datetime]:
    """Month starts after the first arrival, through the month after the last one."""
    bounds = tickets.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    out, y, m = [], bounds["lo"].year, bounds["lo"].month
    while True:
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        cut = dt.datetime(y, m, 1)
        out.append(cut)
        if cut > bounds["hi"]:
            return out


def incremental_ticket_load(spark: SparkSession, landing_dir: str, now: dt.datetime = defaults.NOW,
                            cutoffs: list[dt.datetime] | None = None, store: TableStore | None = None,
                            stop_after: int | None = None) -> DataFrame:
    """Load tickets in runs by arrival time, continuing ids and skipping seen sales.

    Each run takes the rows received after the last committed cutoff and at or before its
    own. A sale is decided by its earliest received row; rows of a ticket_ref already
    loaded or quarantined are ignored. Passing sales get the next ids in (received_at,
    ticket_ref) order; failing ones go to ``ticket_quarantine`` with their rule names. The
    loaded rows, quarantine and cutoff are published in one commit, so a run that stops
    part-way leaves nothing, and calling again resumes after the last committed cutoff.
    ``stop_after`` ends the call after that many runs (the rest resume on the next call).
    Returns the loaded tickets.

    The rows of all runs that are due are resolved, checked and written in one pass; each run then
    publishes its own.
    """
    store = store or TableStore.fresh(spark, "incremental-tickets")
    gallery = Gallery(spark, landing_dir, now)
    landing = gallery.landing("tickets")
    target_schema = spark.createDataFrame([], TICKETS_SCHEMA).schema
    quarantine_schema = spark.createDataFrame([], "ticket_ref bigint, received_at timestamp_ntz, rules array<string>").schema
    last = store.meta("ticket_cutoff")
    last_ts = dt.datetime.fromisoformat(last) if last else None
    cutoffs = sorted(set(cutoffs)) if cutoffs is not None else monthly_cutoffs(landing)
    due = [cut for cut in cutoffs if last_ts is None or cut > last_ts][:stop_after]
    loaded = store.read_or_empty("tickets", target_schema)
    if not due:
        return loaded

    window = landing.where(F.col("received_at") <= F.lit(due[-1]).cast("timestamp_ntz"))
    if last_ts is not None:
        window = window.where(F.col("received_at") > F.lit(last_ts).cast("timestamp_ntz"))
    seen = loaded.select("ticket_ref").unionByName(store.read_or_empty("ticket_quarantine", quarantine_schema).select("ticket_ref"))
    fresh = deciding_ticket_rows(window).join(seen, "ticket_ref", "left_anti")
    cuts = F.array(*[F.lit(cut).cast("timestamp_ntz") for cut in due])
    run = F.size(F.filter(cuts, lambda cut: cut < F.col("received_at")))
    checked = checkpointed(resolve_tickets(fresh, gallery.rows("visitors"), gallery.rows("ticket_types"), gallery.rows("exhibitions"))
                           .withColumns({"rules": broken_rules(ticket_rules()), "run": run}))
    start = loaded.agg(F.coalesce(F.max("ticket_id"), F.lit(0)) + 1).first()[0]
    good = assign_dense_ids(checked.where(F.size("rules") == 0), ["received_at", "ticket_ref"], "ticket_id", start)
    bad = checked.where(F.size("rules") > 0).select("ticket_ref", "received_at", "rules", "run")
    tickets = store.stage_parts("tickets", ticket_output(good, now).select(*TARGET_COLUMNS["tickets"], "run"), "run")
    quarantine = store.stage_parts("ticket_quarantine", bad, "run")
    for i, cut in enumerate(due):
        # Only the run's new rows are added; earlier runs' files stay part of the tables.
        store.commit({"tickets": tickets.get(i, target_schema), "ticket_quarantine": quarantine.get(i, quarantine_schema)},
                     meta={"ticket_cutoff": cut.isoformat()}, append=("tickets", "ticket_quarantine"))
    return store.read("tickets")


def gallery_load_report(spark: SparkSession, landing_dir: str, now: dt.datetime = defaults.NOW) -> DataFrame:
    """Every rule count of every gallery table prepared from one landing folder: what a
    reload would refuse, and why, before anything is written."""
    gallery = Gallery(spark, landing_dir, now)
    return reduce(DataFrame.unionByName, [gallery.prepared(t).violations for t in LOAD_ORDER])
