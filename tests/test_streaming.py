"""Stream jobs give the batch jobs' results, whatever the batch boundaries and restarts."""

import datetime as dt
import uuid

from pyspark.sql import functions as F
from tessera.plans import sales
from tessera.session import shared_dir


def build_feed(spark, folder, table, time_col, n_files):
    """Split a landing table into ``n_files`` arrival-ordered files (one write each)."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    feed = f"{shared_dir(spark)}/test-feeds/{table}-{uuid.uuid4().hex[:8]}"
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    step = (hi - lo) / n_files
    paths = []
    for i in range(n_files):
        a, b = lo + step * i, lo + step * (i + 1)
        part = df.where((F.col(time_col) >= F.lit(a)) & ((F.col(time_col) < F.lit(b)) if i < n_files - 1 else F.lit(True)))
        path = f"{feed}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return feed, df.schema


def test_prior_max_ranges_equal_one_range(spark):
    import random
    from tessera.streaming.tickets import _prior_max
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    # made-up arrivals, with bursts of rows at one instant
    rows = [(i, base + dt.timedelta(minutes=rnd.randint(0, 400)), base + dt.timedelta(hours=rnd.randint(0, 300)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, received_at timestamp_ntz, purchase_ts timestamp_ntz")
    one = {r.id: r._prior for r in _prior_max(df, None, partitions=1).collect()}
    many = {r.id: r._prior for r in _prior_max(df, None, partitions=15).collect()}
    brute = {i: max((p for (_, rr, p) in rows if rr < r), default=None) for (i, r, _) in rows}
    assert one == brute and many == brute


TICKETS = ("ticket_ref bigint, visitor_email string, type_name string, exhibition_title string, visit_date string, "
           "purchase_ts timestamp_ntz, received_at timestamp_ntz")


def write_feed(spark, *files):
    """A feed of made-up sales, given as one list of rows for each file."""
    feed = f"{shared_dir(spark)}/test-feeds/made-up-{uuid.uuid4().hex[:8]}"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TICKETS).coalesce(1).write.parquet(f"{feed}/part-{i:03d}")
    return f"{feed}/*", spark.createDataFrame([], TICKETS).schema
