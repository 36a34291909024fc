"""URL filtering against host and path rules, looked up by hash prefix.

A rule names a host and the start of a path and fits that host, all its
subdomains, and every path that starts so. Each URL is expanded into the
(host suffix, path prefix) expressions that some rule could equal; these meet
the rules on a short hash prefix, the full digest confirms, and the longest
fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict of a URL that no rule fits.
UNLISTED = "allow"

#: Rules of the stock query: verdict, host, start of the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = UNLISTED) -> DataFrame:
    """Each distinct URL of ``pages`` with its host, path, deciding rule and verdict.

    ``rules`` has (verdict, host, path). The longest rule that fits wins; equal
    rules with both verdicts block. A null URL, or one without ``://``, has an
    empty host and path and fits no rule. URLs that no rule fits get
    ``unlisted``. Only expressions as long as some rule are built, so long
    paths and deep hosts cost no more than short ones.
    """
    listed = rules.where("host is not null and path is not null") \
                  .groupBy("host", "path").agg(F.max("verdict").alias("verdict")) \
                  .select(F.concat("host", "path").alias("rule"), "verdict", "host", "path") \
                  .withColumn("digest", _digest(F.col("rule"))).withColumn("prefix", F.substring("digest", 1, 8))
    sizes = listed.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("chars")).first()
    labels, path = F.split("host", r"\."), F.col("path")
    hosts = F.array_compact(F.array(*[
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sorted(sizes["labels"])]))
    paths = F.array_compact(F.array(*[
        F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(sizes["chars"])]))
    urls = pages.select(F.col(url).alias("url")).distinct() \
                .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not sizes["labels"]:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    expanded = urls.select("url", F.explode(hosts).alias("suffix"), F.col("path")) \
                   .select("url", "suffix", F.explode(paths).alias("start")) \
                   .select("url", _digest(F.concat("suffix", "start")).alias("full"))
    fitting = expanded.join(listed, (F.substring("full", 1, 8) == listed["prefix"]) & (F.col("full") == listed["digest"]))
    decided = fitting.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return urls.join(decided, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))


def url_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``pages`` with its URL's host, path, deciding rule and verdict under the stock rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"))
    return pages.join(judged, pages["url"].eqNullSafe(judged["url"])) \
                .select("page_id", "host", "path", "rule", "verdict")


#: The same result as plain SQL over ``pages``.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
  ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
  ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
  SELECT row_number() OVER () AS n, page_id,
    coalesce(lower(regexp_extract(url, '^[\\s\\S]*?://([^/?#]*)', 1)), '') AS host,
    coalesce(regexp_extract(url, '^[\\s\\S]*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages)
SELECT p.page_id, p.host, p.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
  coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR p.host LIKE '%.' || r.host) AND starts_with(p.path, r.path)
GROUP BY p.n, p.page_id, p.host, p.path
"""
