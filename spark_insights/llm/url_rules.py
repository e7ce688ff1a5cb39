"""Judging URLs by host and path rules with an equi-join on hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the crawl: verdict, host and path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, both empty for a null or a URL without ``://``.

    The host is what follows the first ``://`` as written, with a port if there is one.
    """
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(F.split(after, "[?#]", 2)[0], F.lit(""))
    host = F.split(after, "/", 2)[0]
    return F.translate(host, _UPPER, _LOWER), F.substring(after, F.length(host) + 1, F.length(after))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. Each
    distinct part of a URL that rules can tell apart is expanded once, into every suffix of
    its host with every beginning of its path that is as long as some rule's. The expressions
    meet the rules on 32 bits of a SHA-256 digest; the full digests then decide.

    Args:
        pages: a table with a ``url``.
        rules: ``verdict`` (``allow`` or ``block``), ``host``, ``path``. Of rules for the same
            host and path, and of equally long ones, one that blocks wins. Rules with a null
            or an empty host fit nothing.
        default: verdict where no rule fits.

    Returns:
        All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` (host and path in one
        string, null if none fits) and ``verdict``, which replace columns of these names.
    """
    rules = rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("host"), "path").where("host <> '' AND path IS NOT NULL")
    # What rules can see of a URL: so many labels at the host's end, and paths of these lengths.
    # The lengths are as few as a path has characters, however many rules there are.
    seen = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", "[.]"))), F.lit(0)).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths"),
    )
    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    labels, lengths = seen.first()
    scope = [
        F.substring_index("host", ".", -labels).alias("scope_host"),
        F.substring("path", 1, max(lengths, default=0)).alias("scope_path"),
    ]
    scopes = pages.select(*scope).distinct()

    ends = F.expr(r"transform(sequence(1, size(split(scope_host, '[.]'))), i -> substring_index(scope_host, '.', -i))")
    begins = F.array_distinct(F.transform(F.lit(lengths or [0]), lambda n: F.substring("scope_path", F.lit(1), n)))
    tried = scopes.select("*", F.explode(ends).alias("end")).select("*", F.explode(begins).alias("begin"))
    tried = tried.withColumn("digest", F.sha2(F.concat("end", F.lit("/"), "begin"), 256))

    known = rules.withColumn("full", F.sha2(F.concat("host", F.lit("/"), "path"), 256))
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    known = known.select(F.substring("full", 1, 8).alias("short"), "full", rule.alias("found"))
    best = (
        tried.withColumn("short", F.substring("digest", 1, 8))
        .join(known, "short")
        .where("digest = full")
        .groupBy("scope_host", "scope_path")
        .agg(F.max("found").alias("found"))
    )
    kept = [c for c in pages.columns if c not in ("host", "path")]
    return (
        pages.select("*", *scope)
        .join(best, ["scope_host", "scope_path"], "left")
        .select(*kept, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "verdict string, host string, path string")).drop("url")
