"""Derive host and base domain columns from DNS lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.domains import base_domain, delivered_domain, host_name


def with_hosts(lookups: DataFrame) -> DataFrame:
    """Filter to lookups whose `qname` has a host, and add `host` and `base_domain`."""
    # A generator blocks predicate pushdown, so each name is cleaned once rather than once per reference.
    host = F.explode(F.array(host_name(F.col("qname"))))
    lookups_with_host = lookups.withColumn("host", host).filter(
        F.col("host").isNotNull()
    )
    return lookups_with_host.withColumn("base_domain", base_domain(F.col("host")))


def build_name_dictionary(lookups: DataFrame) -> DataFrame:
    """Return one row per raw `qname` with its delivered domain, host, base domain and lookup count."""
    qname_counts = (
        lookups.filter(F.col("qname").isNotNull())
        .groupBy("qname")
        .agg(F.count("*").alias("lookups"))
    )
    return (
        qname_counts.withColumn("domain", delivered_domain(F.col("qname")))
        .withColumn("host", host_name(F.col("qname")))
        .select(
            "qname",
            "domain",
            "host",
            base_domain(F.col("host")).alias("base_domain"),
            "lookups",
        )
    )
