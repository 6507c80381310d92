"""Data-quality reports over the landing tables.

Each report states one family of the schema's constraints and lists or counts every
landing row that would be refused, without loading anything. Counts are pre-aggregated per
key inside each task before any shuffle, so a hot key never travels as raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import over_limit, parse_iso_date
from tessera.functions.money import is_number_text
from tessera.operators.lookup import key_index
from tessera.plans import defaults
from tessera.plans.gallery import (
    DATE_FLOOR, ID_COLUMNS, LOAD_ORDER, PARENTS, REQUIRED, STAFF_ROLES, TEXT_LIMITS, Gallery, restoration_cost,
)
from tessera.sources.landing import read_landing


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_required_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL count of every column the schema requires, per landing table (zeros included)."""
    parts = []
    for table, cols in REQUIRED.items():
        df = read_landing(spark, landing_dir, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_nulls")) for c in cols
        ])).alias("p")).select(F.lit(table).alias("table_name"), "p.column_name", "p.n_nulls"))
    return _union(parts)


def check_ticket_ref_repeats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sale ids on two or more landing rows; n_versions counts distinct rows ignoring
    received_at, so an unchanged re-send has one version."""
    t = read_landing(spark, landing_dir, "tickets")
    body = [c for c in t.columns if c != "received_at"]
    return (t.groupBy("ticket_ref")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*body)).alias("n_versions"))
            .where("n_rows >= 2")
            .select("ticket_ref", F.col("n_rows").cast("long"), F.col("n_versions").cast("long")))


# Natural-key pairs of the three bridge tables.
BRIDGE_PAIRS = {
    "artist_artworks": ("artist_last_name", "artist_first_name", "artwork_title"),
    "exhibition_artworks": ("exhibition_title", "artwork_title"),
    "exhibition_employees": ("exhibition_title", "employee_email"),
}


def check_bridge_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Natural-key pairs on two or more rows of a bridge table; a NULL part is one value.
    ``pair`` joins the parts with ' | ' (NULL as empty); n_variants counts distinct rows."""
    parts = []
    for table, cols in BRIDGE_PAIRS.items():
        df = read_landing(spark, landing_dir, table)
        grouped = (df.groupBy(*cols)
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*df.columns)).alias("n_variants"))
                   .where("n_rows >= 2"))
        parts.append(grouped.select(
            F.lit(table).alias("table_name"),
            F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("pair"),
            F.col("n_rows").cast("long"), F.col("n_variants").cast("long")))
    return _union(parts)


# Natural keys the schema declares unique.
UNIQUE_KEYS = {"visitors": "email", "employees": "email", "exhibitions": "title", "ticket_types": "type_name"}


def check_unique_natural_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Values of unique natural keys held by two or more distinct rows (NULLs never repeat)."""
    parts = []
    for table, key in UNIQUE_KEYS.items():
        df = read_landing(spark, landing_dir, table).distinct()
        parts.append(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                     .where("n_rows >= 2")
                     .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                             F.col("n_rows").cast("long")))
    return _union(parts)


# Ticket references and the parent column each must match.
TICKET_REFERENCES = {
    "visitor_email": ("visitors", "email"),
    "type_name": ("ticket_types", "type_name"),
    "exhibition_title": ("exhibitions", "title"),
}


def check_ticket_orphans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ticket references (non-NULL) that match no landing parent row, with their row counts."""
    tickets = read_landing(spark, landing_dir, "tickets")
    parts = []
    for ref, (parent_table, parent_col) in TICKET_REFERENCES.items():
        used = tickets.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("n_rows"))
        parents = read_landing(spark, landing_dir, parent_table).select(F.col(parent_col).alias(ref)).distinct()
        parts.append(used.join(parents, ref, "left_anti").select(
            F.lit(ref).alias("reference"), F.col(ref).alias("value"), F.col("n_rows").cast("long")))
    return _union(parts)


def _outcomes(child: DataFrame, table: str, reference: str, index: DataFrame, on: dict[str, str]) -> DataFrame:
    """Count child rows per outcome ('none' or 'several') of one reference."""
    keys = list(on.keys())
    used = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    idx = index.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(on.values())], "_n")
    cond = reduce(lambda a, b: a & b, [used[k] == idx[f"_p{i}"] for i, k in enumerate(keys)])
    joined = used.join(idx, cond, "left").select(*keys, "n_rows", F.coalesce("_n", F.lit(0)).alias("_n"))
    return joined.select(F.lit(table).alias("table_name"), F.lit(reference).alias("reference"),
                         F.when(F.col("_n") == 0, "none").when(F.col("_n") > 1, "several").alias("outcome"),
                         "n_rows")


def check_bridge_orphans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bridge, staffing and restoration rows whose natural key matches no distinct parent
    row ('none') or two or more ('several'), counted per table, reference and outcome."""
    def land(t):
        return read_landing(spark, landing_dir, t)

    artists = land("artists").distinct().withColumn("_row", F.lit(1))
    artworks = land("artworks").distinct().withColumn("_row", F.lit(1))
    exhibitions = land("exhibitions").distinct().withColumn("_row", F.lit(1))
    employees = land("employees").distinct().withColumn("_row", F.lit(1))
    artist_last = key_index(artists, ["last_name"], "_row")
    artist_full = key_index(artists, ["last_name", "first_name"], "_row")
    artwork_idx = key_index(artworks, ["title"], "_row")
    exhibition_idx = key_index(exhibitions, ["title"], "_row")
    employee_idx = key_index(employees, ["email"], "_row")

    credits = land("artist_artworks")
    parts = [
        _outcomes(credits.where(F.col("artist_first_name").isNull()), "artist_artworks", "artist",
                  artist_last, {"artist_last_name": "last_name"}),
        _outcomes(credits.where(F.col("artist_first_name").isNotNull()), "artist_artworks", "artist",
                  artist_full, {"artist_last_name": "last_name", "artist_first_name": "first_name"}),
        _outcomes(credits, "artist_artworks", "artwork", artwork_idx, {"artwork_title": "title"}),
        _outcomes(land("exhibition_artworks"), "exhibition_artworks", "exhibition", exhibition_idx,
                  {"exhibition_title": "title"}),
        _outcomes(land("exhibition_artworks"), "exhibition_artworks", "artwork", artwork_idx,
                  {"artwork_title": "title"}),
        _outcomes(land("exhibition_employees"), "exhibition_employees", "exhibition", exhibition_idx,
                  {"exhibition_title": "title"}),
        _outcomes(land("exhibition_employees"), "exhibition_employees", "employee", employee_idx,
                  {"employee_email": "email"}),
        _outcomes(land("restorations"), "restorations", "artwork", artwork_idx, {"artwork_title": "title"}),
    ]
    return (_union(parts).where(F.col("outcome").isNotNull())
            .groupBy("table_name", "reference", "outcome").agg(F.sum("n_rows").cast("long").alias("n_rows")))


def check_date_floors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dates not strictly after the schema's floor day (NULL and unparsable text pass)."""
    specs = [("restorations", "restoration_date", F.col("restoration_date")),
             ("exhibitions", "start_date", F.col("start_date")),
             ("tickets", "visit_date", parse_iso_date("visit_date"))]
    return _union([read_landing(spark, landing_dir, t).agg(
        F.lit(t).alias("table_name"), F.lit(c).alias("rule"),
        F.count_if(F.coalesce(e <= F.lit(DATE_FLOOR), F.lit(False))).cast("long").alias("n_violations"))
        for t, c, e in specs])


def check_non_negative_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Money amounts below zero: restoration costs (as loaded) and ticket prices."""
    specs = [("restorations", "cost", restoration_cost("cost")), ("ticket_types", "price", F.col("price"))]
    return _union([read_landing(spark, landing_dir, t).agg(
        F.lit(t).alias("table_name"), F.lit(c).alias("rule"),
        F.count_if(F.coalesce(e < 0, F.lit(False))).cast("long").alias("n_violations"))
        for t, c, e in specs])


def check_staff_roles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Staffing rows whose role is not exactly one of the allowed roles (NULL included)."""
    staffing = read_landing(spark, landing_dir, "exhibition_employees")
    bad = F.col("role").isNull() | ~F.col("role").isin(*STAFF_ROLES)
    return staffing.where(bad).groupBy("role").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def check_text_lengths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Values over their column's length limit once trailing spaces are removed."""
    parts = []
    for table, limits in TEXT_LIMITS.items():
        df = read_landing(spark, landing_dir, table)
        counts = df.agg(*[F.count_if(over_limit(c, n)).alias(c) for c, n in limits.items()])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_over")) for c in limits
        ])).alias("p")).select(F.lit(table).alias("table_name"), "p.column_name", "p.n_over"))
    return _union(parts)


def check_cost_fit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Restoration cost texts that are not numbers, or that overflow decimal(10,2) once
    rounded to 2 places, with their row counts (NULLs are not listed)."""
    r = read_landing(spark, landing_dir, "restorations").where(F.col("cost").isNotNull())
    problem = (F.when(~is_number_text("cost"), "not a number")
               .when(restoration_cost("cost").isNull(), "overflow"))
    return (r.groupBy("cost").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("cost", "problem", "n_rows"))


# Landing columns holding dates as text.
DATE_TEXT_COLUMNS = (("artists", "birth_date"), ("artists", "death_date"), ("tickets", "visit_date"))


def parse_landing_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct non-NULL date texts that are not ISO calendar dates, with row counts."""
    parts = []
    for table, col in DATE_TEXT_COLUMNS:
        df = read_landing(spark, landing_dir, table).where(F.col(col).isNotNull())
        parts.append(df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
                     .where(parse_iso_date("value").isNull())
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows"))
    return _union(parts)


def check_primary_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL and repeated primary keys of every prepared table. Parents that were not found, or
    found several times, show as NULL keys of the bridge tables."""
    gallery = Gallery(spark, landing_dir, defaults.NOW)
    reports = []
    for table in LOAD_ORDER:
        keys = [ID_COLUMNS[table]] if table in ID_COLUMNS else [ID_COLUMNS[parent] for parent in PARENTS[table]]
        null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        groups = gallery.rows(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("null", null)
        repeated = ~F.col("null") & (F.col("n") > 1)
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
        reports.append(groups.agg(
            F.lit(table).alias("table_name"), total(F.lit(True)).alias("n_rows"), total(F.col("null")).alias("n_null_keys"),
            F.count_if(repeated).cast("long").alias("n_repeated_keys"), total(repeated).alias("n_repeated_rows")))
    return reduce(DataFrame.unionByName, reports)


def artwork_schedule_clashes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Artworks needed in two places on a common day: by two exhibitions, or by a restoration
    while on show. An exhibition needs its artworks from its first to its last day."""
    gallery = Gallery(spark, landing_dir, defaults.NOW)
    open_days = gallery.rows("exhibitions").where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    shown = (gallery.rows("exhibition_artworks").select("artwork_id", "exhibition_id").dropna().distinct()
             .join(open_days.select("exhibition_id", "start_date", "end_date"), "exhibition_id"))
    others = shown.select("artwork_id", F.col("exhibition_id").alias("other_id"), F.col("start_date").alias("_start"),
                          F.col("end_date").alias("_end"))
    meets = lambda end, start: F.col(end).isNull() | (F.col(end) >= F.col(start))
    shows = (shown.join(others, "artwork_id")
             .where((F.col("exhibition_id") < F.col("other_id")) & meets("end_date", "_start") & meets("_end", "start_date"))
             .select("artwork_id", "exhibition_id", F.lit("exhibition").alias("other_kind"), "other_id",
                     F.greatest("start_date", "_start").alias("first_day"), F.least("end_date", "_end").alias("last_day")))
    repairs = (shown.join(gallery.rows("restorations").select("artwork_id", "restoration_id", "restoration_date"), "artwork_id")
               .where((F.col("restoration_date") >= F.col("start_date")) & meets("end_date", "restoration_date"))
               .select("artwork_id", "exhibition_id", F.lit("restoration").alias("other_kind"),
                       F.col("restoration_id").alias("other_id"), F.col("restoration_date").alias("first_day"),
                       F.col("restoration_date").alias("last_day")))
    return shows.unionByName(repairs)
