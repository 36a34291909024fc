"""Which domains draw the requests, at any level of the name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifisets.operators.sizing import broadcast_if_small
from wifisets.plans.ingest import clean_audit
from wifisets.session import fresh_dir
from wifisets.sources.audit import audit_table


def host_hierarchy_hitters(requests: DataFrame, percent: int = 1) -> DataFrame:
    """Domains with ``percent`` percent of all requests beyond those of their own heavy subdomains.

    ``requests`` has one row for each request, with its ``host``. Returns
    (domain, requests, own_requests, share). A domain with less than ``percent``
    of all requests can't be heavy. The others are at most 100 / ``percent`` at
    each level of the names: few enough to settle on the driver, from the number
    of requests that end at each.
    """
    spark = requests.sparkSession
    path = fresh_dir(spark, "host-requests")
    requests.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    hosts = spark.read.schema("host string, n long").parquet(path)
    total = hosts.agg(F.sum("n")).first()[0] or 0
    parts = F.split("host", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    domains = hosts.select("host", "n", F.explode(levels).alias("domain")).where("domain != ''")
    large = domains.groupBy("domain").agg(F.sum("n").alias("requests")).where(100 * F.col("requests") >= percent * total)
    longest = F.max(F.struct(F.length("domain"), "domain"))["domain"].alias("domain")
    ends = domains.join(broadcast_if_small(large.select("domain")), "domain").groupBy("host", "n").agg(longest) \
                  .groupBy("domain").agg(F.sum("n").alias("ends"))

    known = {r.domain: (r.requests, r.ends or 0) for r in large.join(ends, "domain", "left").collect()}
    own = {domain: here for domain, (_, here) in known.items()}
    heavy = []
    for domain in sorted(own, key=len, reverse=True):
        if 100 * own[domain] >= percent * total:
            heavy.append((domain, known[domain][0], own[domain], own[domain] / total))
            continue
        rest = domain
        while "." in rest:                                   # what isn't heavy counts for the next longest domain
            rest = rest.split(".", 1)[1]
            if rest in own:
                own[rest] += own[domain]
                break
    return spark.createDataFrame(heavy, "domain string, requests long, own_requests long, share double")


def host_hierarchy_hitters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains, at any level, that draw 1% of all requests beyond what their own busy subdomains draw."""
    return host_hierarchy_hitters(clean_audit(audit_table(spark, tables_dir)))
