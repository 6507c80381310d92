"""Ticket sales as a stream.

The ticket feed arrives as Parquet files in arrival order. Every job decides a sale by
its earliest received row: within a micro-batch the deciding row is picked per ticket_ref
(same rule as the batch load), and a ref already seen in an earlier batch produces nothing.
Results therefore do not depend on where batch boundaries fall, and, with exactly-once
commits, not on restarts either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.ids import in_ranges
from tessera.operators.rules import broken_rules
from tessera.operators.store import Staged, TableStore
from tessera.plans import defaults
from tessera.plans.gallery import (
    deciding_ticket_rows, indexed_ticket_parents, resolve_tickets, ticket_output, ticket_rules,
)
from tessera.streaming.common import file_stream, run_exactly_once

SEEN_SCHEMA = "ticket_ref bigint"
# Columns of the accepted sales.
SALE_COLUMNS = ("ticket_ref", "visitor_id", "ticket_type_id", "exhibition_id", "purchase_date", "visit_date")


def _unseen(batch: DataFrame, store: TableStore, seen_table: str) -> DataFrame:
    seen = store.read_or_empty(seen_table, batch.sparkSession.createDataFrame([], SEEN_SCHEMA).schema)
    return deciding_ticket_rows(batch).join(seen, "ticket_ref", "left_anti")


def ingest_ticket_stream(spark: SparkSession, feed_dir: str, schema: StructType, visitors: DataFrame,
                         ticket_types: DataFrame, exhibitions: DataFrame, store: TableStore, checkpoint: str,
                         now: dt.datetime = defaults.NOW, files_per_batch: int = 1) -> DataFrame:
    """Deduplicate, resolve and check streamed sales; passing sales go to
    ``stream_tickets``, failing deciding rows to ``stream_quarantine`` with rule names."""
    rules = ticket_rules()
    # The parents stay as they are while the stream runs.
    parents = indexed_ticket_parents(visitors, ticket_types, exhibitions)

    def handle(batch: DataFrame, st: TableStore):
        fresh = _unseen(batch, st, "stream_seen_refs")
        resolved = resolve_tickets(fresh, *parents)
        checked = ticket_output(resolved, now).select(*SALE_COLUMNS, "received_at", broken_rules(rules).alias("rules")).persist()
        good = checked.where(F.size("rules") == 0).select(*SALE_COLUMNS)
        bad = checked.where(F.size("rules") > 0).select("ticket_ref", "received_at", "rules")
        tables = {"stream_tickets": good, "stream_quarantine": bad,
                  "stream_seen_refs": checked.select("ticket_ref")}
        return tables, tuple(tables), {}, [checked]

    run_exactly_once(file_stream(spark, feed_dir, schema, files_per_batch), store, "ingest", checkpoint, handle)
    return store.read("stream_tickets")


def stream_revenue(spark: SparkSession, feed_dir: str, schema: StructType, ticket_types: DataFrame,
                   store: TableStore, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Running sales and list-price revenue per exhibition, each sale counted once.

    The running totals (one row per exhibition) are merged with each batch's totals and
    republished; the seen refs are appended.
    """
    prices = ticket_types.select("type_name", "price")
    totals_schema = "exhibition_title string, n_sales bigint, n_unpriced bigint, revenue decimal(22,2)"

    def handle(batch: DataFrame, st: TableStore):
        fresh = _unseen(batch, st, "revenue_seen_refs").persist()
        per_type = fresh.groupBy("exhibition_title", "type_name").agg(F.count(F.lit(1)).alias("n"))
        part = per_type.join(prices, "type_name", "left").groupBy("exhibition_title").agg(
            F.sum("n").cast("long").alias("n_sales"),
            F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_unpriced"),
            F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
        old = st.read_or_empty("revenue_totals", spark.createDataFrame([], totals_schema).schema)
        merged = old.unionByName(part).groupBy("exhibition_title").agg(
            F.sum("n_sales").cast("long").alias("n_sales"), F.sum("n_unpriced").cast("long").alias("n_unpriced"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
        return ({"revenue_totals": merged, "revenue_seen_refs": fresh.select("ticket_ref")},
                ("revenue_seen_refs",), {}, [fresh])

    run_exactly_once(file_stream(spark, feed_dir, schema, files_per_batch), store, "revenue", checkpoint, handle)
    return store.read_or_empty("revenue_totals", spark.createDataFrame([], totals_schema).schema)


def _prior_max(batch: DataFrame, carried, partitions: int | None = None) -> DataFrame:
    """Add ``_prior``: the largest purchase_ts among rows received strictly earlier (in this
    batch, or any earlier batch through ``carried``).

    Rows are first reduced to one row per arrival instant (so a burst of rows arriving at
    one instant is combined map-side). The running maximum is taken within ranges of instants,
    plus the maximum of all earlier ranges. The result joins back on the arrival instant.
    """
    instants = in_ranges(batch.groupBy("received_at").agg(F.max("purchase_ts").alias("_m")), ["received_at"], partitions)
    earlier = Window.partitionBy("_range").orderBy("_position").rowsBetween(Window.unboundedPreceding, -1)
    within = instants.withColumn("_within", F.max("_m").over(earlier))
    # One row per partition.
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = instants.groupBy("_range").agg(F.max("_m").alias("_v")).select("_range", F.max("_v").over(before).alias("_before"))
    prior = within.join(F.broadcast(offsets), "_range").select(
        "received_at", F.greatest("_within", "_before", F.lit(carried).cast("timestamp_ntz")).alias("_prior"))
    return batch.join(prior, "received_at")


def _open_counts(store: TableStore, earliest: dt.datetime | None, schema: str) -> tuple[DataFrame, list[Staged]]:
    """The visit counts that sales from ``earliest`` on can change, and the file sets of the settled ones.

    Each batch writes the days that later batches can still reach as a file set of their own. If that set is
    gone (the table was compacted) or ``earliest`` lies before it (a longer lateness), all counts are open.
    """
    counts = store.read_or_empty("visit_counts", store.spark.createDataFrame([], schema).schema)
    last = store.meta("visits_open_counts")
    sets = store.file_sets("visit_counts") if store.exists("visit_counts") else []
    if not last or last["path"] not in sets or earliest.date() < dt.date.fromisoformat(last["day"]):
        return counts, []
    settled = [Staged(path, counts.schema) for path in sets if path != last["path"]]
    return counts.where(F.col("purchase_day") >= F.lit(dt.date.fromisoformat(last["day"]))), settled


def stream_visits(spark: SparkSession, feed_dir: str, schema: StructType, store: TableStore, checkpoint: str,
                  lateness: dt.timedelta = defaults.STREAM_LATENESS, files_per_batch: int = 1) -> DataFrame:
    """Sales per exhibition and purchase day with late rows admitted within ``lateness``.

    Event time is purchase_ts (rows without one are skipped). A row is dropped when its
    purchase_ts is earlier than the largest purchase_ts of rows received strictly before
    it, minus ``lateness``; a ticket_ref counts once, at its first admitted row.
    """
    counts_schema = "exhibition_title string, purchase_day date, n_sales bigint"
    late_micros = int(lateness.total_seconds() * 1_000_000)

    def handle(batch: DataFrame, st: TableStore):
        carried = st.meta("visits_max_purchase_ts")
        carried_ts = dt.datetime.fromisoformat(carried) if carried else None
        timed = batch.where(F.col("purchase_ts").isNotNull()).persist()
        with_prior = _prior_max(timed, carried_ts)
        admitted = with_prior.where(F.col("_prior").isNull() | (
            F.col("purchase_ts") >= F.timestamp_add("MICROSECOND", F.lit(-late_micros), F.col("_prior"))))
        fresh = _unseen(admitted.drop("_prior"), st, "visits_seen_refs").select(
            "ticket_ref", "exhibition_title", F.to_date("purchase_ts").alias("purchase_day")).persist()
        part = fresh.groupBy("exhibition_title", "purchase_day").agg(F.count(F.lit(1)).cast("long").alias("n_sales"))
        new_max = timed.agg(F.max("purchase_ts")).first()[0]
        top = max([x for x in (carried_ts, new_max) if x is not None], default=None)
        open_from = (top - lateness).date() if top is not None else dt.date.min

        old, settled = _open_counts(st, carried_ts - lateness if carried_ts else None, counts_schema)
        merged = old.unionByName(part).groupBy("exhibition_title", "purchase_day").agg(
            F.sum("n_sales").cast("long").alias("n_sales"))
        is_open = (F.col("purchase_day") >= F.lit(open_from)).cast("int")
        written = st.stage_parts("visit_counts", merged.withColumn("_open", is_open), "_open")
        meta = {"visits_max_purchase_ts": top.isoformat()} if top is not None else {}
        meta["visits_open_counts"] = {"day": open_from.isoformat(), "path": written[1].path if 1 in written else None}
        return ({"visit_counts": [*settled, *written.values()] or merged.schema, "visits_seen_refs": fresh.select("ticket_ref")},
                ("visits_seen_refs",), meta, [fresh, timed])

    run_exactly_once(file_stream(spark, feed_dir, schema, files_per_batch), store, "visits", checkpoint, handle)
    return store.read_or_empty("visit_counts", spark.createDataFrame([], counts_schema).schema)
