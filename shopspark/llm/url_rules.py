"""Judge page addresses by host and path rules, as a sorted interval sweep.

A rule names a host and a path prefix. It fits its host and every subdomain
when the address's path starts with the rule's path; the longest fitting rule
decides. Host names are compared in reversed-label form (``www.example.com``
becomes ``com.example.www.``), so "this host and its subdomains" is a prefix,
and a prefix is an interval of the sorted keys. One sorted pass over rule
starts, addresses and rule ends then sees at each address which intervals are
open. They are nested, so they form a stack: the number of open intervals is
the depth, and the innermost rule is the last one that started at that depth.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

LANGUAGE_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: a domain is a prefix of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               salts: int = 256) -> DataFrame:
    """``pages`` with columns host, path, rule and verdict.

    ``rules`` has string columns host, path and verdict (``allow`` or
    ``block``); a rule given twice with both verdicts blocks. The longest rule
    (host and path together, then host) wins. Addresses that no rule fits,
    null addresses and texts without ``://`` get a null rule and ``default``.
    Input columns named like a result column are replaced; repeated rows are
    each judged.

    Every distinct address is swept once per rule path that its own path
    starts with. ``salts`` splits each top-level domain, so one host may hold
    any share of the rows; the rules are repeated for each salt.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    # At most as many numbers as the longest rule path has characters.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")

    place = {"top": F.substring_index("key", ".", 1)}
    starts = rules.select(
        F.col("path").alias("prefix"), reversed_host(F.col("host")).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    addresses = pages.select("host", "path").distinct()
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    asked = (addresses.select("host", "path", F.explode(fitting).alias("n"))
             .withColumn("prefix", F.expr("substring(path, 1, n)"))
             .join(rules.select(F.col("path").alias("prefix")).distinct(), "prefix", "left_semi")
             .select("prefix", reversed_host(F.col("host")).alias("key"), "host", "path",
                     F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int").alias("salt")))

    # An interval ends after every key with its prefix: byte FF follows any UTF-8 text.
    at, end = F.encode("key", "UTF-8"), F.concat(F.encode("key", "UTF-8"), F.lit(bytearray(b"\xff")))
    none = F.lit(None)
    events = (
        starts.withColumns(place).select("prefix", "top", "salt", at.alias("at"), F.lit(0).alias("kind"),
                                         F.lit(1).alias("step"), "found", none.cast("string").alias("host"),
                                         none.cast("string").alias("path"))
        .unionByName(starts.withColumns(place).select(
            "prefix", "top", "salt", end.alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("step"),
            F.when(F.lit(False), F.col("found")).alias("found"), none.cast("string").alias("host"),
            none.cast("string").alias("path")))
        .unionByName(asked.withColumns(place).select(
            "prefix", "top", "salt", at.alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("step"), "host", "path"),
            allowMissingColumns=True))
    sweep = W.partitionBy("prefix", "top", "salt").orderBy("at", "kind").rowsBetween(W.unboundedPreceding, 0)
    level = W.partitionBy("prefix", "top", "salt", "depth").orderBy("at", "kind").rowsBetween(W.unboundedPreceding, 0)
    best = (events.withColumn("depth", F.sum("step").over(sweep))
            .withColumn("found", F.last("found", ignorenulls=True).over(level))
            .where("kind = 1 AND depth > 0")
            .groupBy("host", "path").agg(F.max("found").alias("found"))
            .select("host", "path", "found.rule", "found.verdict"))
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judge_pages(spark: SparkSession, location: str) -> DataFrame:
    """Verdict of the language rules for every stored page."""
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


# The same verdicts by comparing every page with every rule.
JUDGE_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
cut AS (SELECT page_id,
  translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
  coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path FROM pages),
fits AS (SELECT c.page_id, r.host || r.path AS rule, r.verdict,
  row_number() OVER (PARTITION BY c.page_id ORDER BY length(r.host || r.path) DESC) AS n
  FROM cut c JOIN rules r ON (c.host = r.host OR ends_with(c.host, '.' || r.host)) AND starts_with(c.path, r.path))
SELECT c.page_id, c.host, c.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM cut c LEFT JOIN fits f ON f.page_id = c.page_id AND f.n = 1
"""
