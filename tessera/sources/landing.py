"""Landing tables: the raw rows the load and upkeep jobs receive, one Parquet file each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve landing tables of the gallery data set.
LANDING_TABLES = (
    "ticket_types", "visitors", "exhibitions", "artworks", "artists", "employees",
    "artist_artworks", "exhibition_artworks", "exhibition_employees", "restorations",
    "tickets", "access_log",
)


def landing_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(landing_path(folder, name))
