"""Allow and block lists for URLs.

A rule names a host (and its subdomains) and the beginning of a path. Each distinct URL is expanded
into the host suffixes and path beginnings that a rule could name; these expressions are joined
with the rules on a short prefix of their SHA-256, and the full digest confirms a match.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_BYTES = 4

#: Verdict, host and path of each rule of the crawl list.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased, with any port) and path; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it; ``otherwise`` holds where none does.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's path; of two verdicts for one host and path, ``block`` wins.
    Rules with a null field are ignored. Returns one row per input row: ``id_column``, ``host``,
    ``path``, ``rule`` (host and path, null where none fits) and ``verdict``. A null URL or one
    without ``://`` has an empty host and path. Other columns are left out.
    """
    rules = rules.dropna(subset=["verdict", "host", "path"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # The forms of rules in use: one row for each pair of label count and path length, however many rules.
    forms = [(r[0], r[1]) for r in rules.select(labels(F.col("host")), F.length("path")).distinct().collect()]
    listed = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruled"), digest("host", "path"), F.length("host").alias("host_length")).withColumn("short", F.substring("digest", 1, PREFIX_BYTES))

    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(id_column), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    urls = rows.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    expressions = F.array(*[
        F.when((labels(F.col("host")) >= n) & (F.length("path") >= size), F.struct(F.substring_index("host", ".", -n).alias("host"), F.substring("path", 1, size).alias("path")))
        for n, size in forms
    ]) if forms else F.array().cast("array<struct<host:string,path:string>>")
    expanded = urls.select("url", F.explode(F.array_compact(expressions)).alias("e")).select("url", digest("e.host", "e.path"))
    found = (
        expanded.withColumn("short", F.substring("digest", 1, PREFIX_BYTES)).alias("u")
        .join(listed.alias("r"), (F.col("u.short") == F.col("r.short")) & (F.col("u.digest") == F.col("r.digest")))
        .groupBy("url").agg(F.max(F.struct(F.length("rule").alias("size"), "host_length", "rule", "ruled")).alias("best"))
    )
    return rows.join(found, "url", "left").select(
        id_column, host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.ruled", F.lit(otherwise)).alias("verdict"))


def digest(host: str, path: str) -> Column:
    # The zero byte keeps the end of the host apart from the start of the path.
    return F.unhex(F.sha2(F.concat(F.col(host), F.lit("\0"), F.col(path)), 256)).alias("digest")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl list for every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark, CRAWL_RULES))
