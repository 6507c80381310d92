"""Sales reports over the landing tickets.

A sale is one ticket_ref, taken from its deciding landing row (the earliest received,
ties broken by the row's other values), with the visit date parsed strictly. Reports first
reduce sales to one row per reported group inside each task, so the hot exhibition is
combined map-side instead of being shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parse_iso_date
from tessera.operators.ids import assign_dense_ids, checkpointed
from tessera.plans import defaults
from tessera.plans.gallery import deciding_ticket_rows, restoration_cost
from tessera.sources.landing import read_landing


def sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per ticket_ref (its deciding landing row), visit_date parsed to a date."""
    deciding = deciding_ticket_rows(read_landing(spark, landing_dir, "tickets"))
    return deciding.withColumn("visit_date", parse_iso_date("visit_date"))


def exhibition_ticket_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales and list-price revenue per exhibition; sales of an unknown type are unpriced."""
    per_type = sales(spark, landing_dir).groupBy("exhibition_title", "type_name").agg(
        F.count(F.lit(1)).alias("n"))
    prices = read_landing(spark, landing_dir, "ticket_types").select("type_name", "price")
    priced = per_type.join(prices, "type_name", "left")
    return priced.groupBy("exhibition_title").agg(
        F.sum("n").cast("long").alias("n_sales"),
        F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_unpriced"),
        F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def daily_visits_per_exhibition(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per exhibition and visit day (sales without a valid visit date are left out)."""
    s = sales(spark, landing_dir).where(F.col("visit_date").isNotNull())
    return s.groupBy("exhibition_title", "visit_date").agg(F.count(F.lit(1)).cast("long").alias("n_sales"))


def repeat_visitors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitor emails with sales for two or more distinct exhibitions."""
    s = sales(spark, landing_dir).where(F.col("visitor_email").isNotNull())
    return (s.groupBy("visitor_email").agg(
        F.count_distinct("exhibition_title").cast("long").alias("n_exhibitions"),
        F.count(F.lit(1)).cast("long").alias("n_sales"),
        F.min("visit_date").alias("first_visit"), F.max("visit_date").alias("last_visit"))
        .where("n_exhibitions >= 2"))


def exhibition_audience_overlap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visitors that two exhibitions share, and their part of all visitors of either.

    Visitors who saw the same exhibitions are counted together first, so that pairs are made once for
    each such set, not for each visitor. Exhibitions are numbered by the size of their audience. Each one
    gets the sets of its visitors as lists of higher numbers and counts them where they arrive, so pairs
    are never shuffled, and the exhibition that most people saw gathers no lists.
    """
    seen = deciding_ticket_rows(read_landing(spark, landing_dir, "tickets")).where(F.col("visitor_email").isNotNull())
    sets = seen.groupBy("visitor_email").agg(F.array_sort(F.collect_set("exhibition_title")).alias("titles"))
    sets = checkpointed(sets.groupBy("titles").agg(F.count(F.lit(1)).alias("n")).withColumn("set", F.monotonically_increasing_id()))
    audience = sets.select(F.explode("titles").alias("title"), "n").groupBy("title").agg(F.sum("n").alias("n"))
    # One row for each exhibition, small enough for every executor.
    audience = checkpointed(assign_dense_ids(audience, ["n", "title"], "number").withColumn("number", F.col("number").cast("int")))
    numbers = F.broadcast(audience.select("title", "number"))
    numbered = (sets.where(F.size("titles") > 1).select("set", "n", F.explode("titles").alias("title")).join(numbers, "title")
                .groupBy("set", "n").agg(F.array_sort(F.collect_list("number")).alias("numbers")))
    higher = (numbered.select("n", "numbers", F.posexplode("numbers").alias("at", "a")).where(F.col("at") + 1 < F.size("numbers"))
              .select("a", "n", F.slice("numbers", F.col("at") + 2, F.size("numbers")).alias("higher")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (higher.repartition(partitions, "a").select("a", "n", F.explode("higher").alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("n_shared")))
    side = lambda key: F.broadcast(audience.select(F.col("number").alias(key), F.struct("title", "n").alias(f"_{key}")))
    named = pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"), "n_shared")
    return named.select(F.col("_a.title").alias("title_a"), F.col("_b.title").alias("title_b"), F.col("_a.n").alias("n_a"),
                        F.col("_b.n").alias("n_b"), "n_shared",
                        (F.col("n_shared") / (F.col("_a.n") + F.col("_b.n") - F.col("n_shared"))).alias("overlap"))


def top_exhibitions_by_visits(spark: SparkSession, landing_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k exhibitions with the most sales, ties by title, ranked 1..k.

    ``orderBy(...).limit(k)`` plans a per-task top-k merged at the end, so no task sorts
    all exhibitions; only the k winners are numbered.
    """
    counts = sales(spark, landing_dir).groupBy("exhibition_title").agg(F.count(F.lit(1)).cast("long").alias("n_sales"))
    top = counts.orderBy(F.desc("n_sales"), F.asc("exhibition_title")).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("n_sales"), F.asc("exhibition_title"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "exhibition_title", "n_sales")


def _split_titles(rows: DataFrame, key: list[str], common: DataFrame) -> DataFrame:
    """One row per ``key`` with the artwork titles of its rows: those in ``common`` and the ``rare`` others."""
    marked = rows.join(common.withColumn("_common", F.lit(True)), "artwork_title", "left")
    return marked.groupBy(*key).agg(
        F.array_sort(F.collect_set(F.when(F.col("_common"), F.col("artwork_title")))).alias("common"),
        F.collect_set(F.when(F.col("_common").isNull(), F.col("artwork_title"))).alias("rare"))


def artist_exposure(spark: SparkSession, landing_dir: str, common_from: int = 100) -> DataFrame:
    """Per credited artist name: exhibitions showing one of their works, and the sales of
    those exhibitions (each sale once per artist).

    Titles such as "Untitled" are credited to many artists and shown in many exhibitions. Artists
    credited with the same titles of this kind (shown in ``common_from`` exhibitions or more) share the
    same exhibitions through them, and exhibitions showing the same ones are counted together. Only the
    other titles are followed from each artist to each exhibition.
    """
    artist = ["artist_last_name", "artist_first_name"]
    credits = read_landing(spark, landing_dir, "artist_artworks").select(*artist, "artwork_title").where(F.col("artwork_title").isNotNull())
    shows = read_landing(spark, landing_dir, "exhibition_artworks").select("exhibition_title", "artwork_title").distinct()
    common = shows.groupBy("artwork_title").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= common_from).select("artwork_title")
    per_exhibition = sales(spark, landing_dir).groupBy("exhibition_title").agg(F.count(F.lit(1)).alias("n"))
    artists = checkpointed(_split_titles(credits, artist, common))
    exhibitions = checkpointed(_split_titles(shows, ["exhibition_title"], common).join(per_exhibition, "exhibition_title", "left")
                               .withColumn("n", F.coalesce("n", F.lit(0))).withColumnRenamed("common", "shown"))

    alike = exhibitions.groupBy("shown").agg(F.count(F.lit(1)).alias("n_exhibitions"), F.sum("n").alias("n_sales"))
    met = (artists.select("common").distinct().select("common", F.explode("common").alias("title"))
           .join(alike.select("*", F.explode("shown").alias("title")), "title").drop("title").distinct())
    through_common = artists.join(met.groupBy("common").agg(F.sum("n_exhibitions").alias("n_exhibitions"), F.sum("n_sales").alias("n_sales")), "common")
    through_rare = (artists.select(*artist, "common", F.explode("rare").alias("title"))
                    .join(exhibitions.select("exhibition_title", "shown", "n", F.explode("rare").alias("title")), "title")
                    .where(~F.arrays_overlap("common", "shown")).select(*artist, "exhibition_title", "n").distinct()
                    .select(*artist, F.lit(1).alias("n_exhibitions"), F.col("n").alias("n_sales")))
    return (through_common.select(*artist, "n_exhibitions", "n_sales").union(through_rare).groupBy(*artist)
            .agg(F.sum("n_exhibitions").cast("long").alias("n_exhibitions"), F.sum("n_sales").cast("long").alias("n_sales")))


def restoration_spend_by_exhibition(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Restorations of the artworks shown in each exhibition and their exact total cost.

    Restorations are summed per artwork title first, so a title shown in many exhibitions
    joins one pre-aggregated row instead of every restoration.
    """
    restorations = read_landing(spark, landing_dir, "restorations").distinct().withColumn(
        "_cost", restoration_cost("cost")).where(F.col("_cost").isNotNull())
    per_title = restorations.groupBy("artwork_title").agg(F.count(F.lit(1)).alias("n"), F.sum("_cost").alias("s"))
    shows = read_landing(spark, landing_dir, "exhibition_artworks").select(
        "exhibition_title", "artwork_title").distinct()
    return (shows.join(per_title, "artwork_title").groupBy("exhibition_title")
            .agg(F.sum("n").cast("long").alias("n_restorations"), F.sum("s").cast("decimal(22,2)").alias("spend")))


def artwork_exhibition_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct exhibition titles listing each artwork title."""
    shows = read_landing(spark, landing_dir, "exhibition_artworks")
    return shows.groupBy("artwork_title").agg(F.count_distinct("exhibition_title").cast("long").alias("n_exhibitions"))


def staff_assignments_per_employee(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct exhibitions per employee email and role (a NULL role is its own group)."""
    staffing = read_landing(spark, landing_dir, "exhibition_employees")
    return staffing.groupBy("employee_email", "role").agg(
        F.count_distinct("exhibition_title").cast("long").alias("n_exhibitions"))


def exhibitions_without_curator(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exhibition titles with no staffing row whose role is exactly 'curator'."""
    titles = read_landing(spark, landing_dir, "exhibitions").select("title").distinct()
    curated = (read_landing(spark, landing_dir, "exhibition_employees")
               .where(F.col("role") == "curator").select(F.col("exhibition_title").alias("title")))
    return titles.join(curated, "title", "left_anti")


def ticket_type_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each ticket type among the sales of each exhibition."""
    counts = sales(spark, landing_dir).groupBy("exhibition_title", "type_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"))
    total = F.sum("n_sales").over(Window.partitionBy("exhibition_title"))
    return counts.withColumn("share", (F.col("n_sales") / total).cast("double"))


def purchase_lead_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whole days from purchase to visit per exhibition: count, min, max and mean."""
    s = sales(spark, landing_dir).where(F.col("purchase_ts").isNotNull() & F.col("visit_date").isNotNull())
    lead = F.datediff(F.col("visit_date"), F.to_date("purchase_ts"))
    return s.withColumn("lead", lead).groupBy("exhibition_title").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"), F.min("lead").cast("int").alias("min_lead"),
        F.max("lead").cast("int").alias("max_lead"), F.avg("lead").cast("double").alias("avg_lead"))


def late_ticket_arrivals(spark: SparkSession, landing_dir: str, delay: dt.timedelta = defaults.LATE_DELAY) -> DataFrame:
    """Landing rows that arrived more than ``delay`` after purchase, per arrival day."""
    t = read_landing(spark, landing_dir, "tickets").where(F.col("purchase_ts").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("purchase_ts"), F.col("received_at"))
    limit = int(delay.total_seconds() * 1_000_000)
    late = t.withColumn("_delay", micros).where(F.col("_delay") > limit)
    return late.groupBy(F.to_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_late"),
        (F.max("_delay") / F.lit(3_600_000_000.0)).cast("double").alias("max_delay_hours"))


def approx_distinct_visitors(spark: SparkSession, landing_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitor emails per exhibition (HyperLogLog++, mergeable per task)."""
    t = read_landing(spark, landing_dir, "tickets")
    return t.groupBy("exhibition_title").agg(
        F.approx_count_distinct("visitor_email", rsd).cast("long").alias("n_visitors"))


def approx_restoration_cost_quantiles(spark: SparkSession, landing_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of restoration cost (rank error 1/accuracy)."""
    r = read_landing(spark, landing_dir, "restorations").select(restoration_cost("cost").cast("double").alias("c"))
    q = F.percentile_approx("c", [0.25, 0.5, 0.75, 0.99], accuracy)
    return r.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def approx_hot_exhibitions(spark: SparkSession, landing_dir: str, share: float = defaults.HOT_SHARE) -> DataFrame:
    """Exhibitions holding more than ``share`` of all ticket rows.

    Counts per title are combined map-side, so the shuffle carries one row per title per
    task; the counts are exact, which is within any error bound.
    """
    t = read_landing(spark, landing_dir, "tickets")
    counts = t.groupBy("exhibition_title").agg(F.count(F.lit(1)).alias("n"))
    total = t.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") > F.lit(share) * total).select(
        "exhibition_title", F.col("n").cast("long").alias("est_rows"))
