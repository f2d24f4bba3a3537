"""Judge captures by the URL lists that were in force when they were fetched.

Lists change: a host is listed, taken off and listed again.  Dated entries are
turned into intervals of validity, and each capture is joined to the intervals
of its host and the host's parent domains that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url) -> Column:
    """Lower-case host of a URL; empty if it has none."""
    return F.lower(F.regexp_extract(url, HOST, 1))


def domains_of(host) -> Column:
    """A host and its parent domains, the longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame, domain_col: str = "domain", listed_col: str = "listed",
                       since_col: str = "since") -> DataFrame:
    """Spans in which each ``domain`` was listed: ``valid_from`` up to, but not at, ``valid_to``.

    An entry holds until the domain's next one; the last has no end (null).  Of
    entries of one domain and time, a listing wins.  Entries without a domain,
    state or time are left out.
    """
    known = entries.select(F.lower(entries[domain_col]).alias("domain"), entries[listed_col].alias("listed"),
                           entries[since_col].alias("valid_from")).dropna()
    states = known.groupBy("domain", "valid_from").agg(F.max("listed").alias("listed"))
    later = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return states.withColumn("valid_to", later).where("listed").drop("listed")


def listed_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Whether each capture's host was listed at its fetch time, and by which entry.

    Returns the id, ``host``, ``fetched_at``, ``listed``, and of the longest listed
    domain ``domain``, ``valid_from`` and ``valid_to``.  Captures without a host or
    time are not listed.  Every capture gives a row, also if its id is null or
    repeats.  Other columns are left out.
    """
    rows = captures.select(captures[id_col].alias("id"), host_of(captures[url_col]).alias("host"),
                           captures[time_col].alias("fetched_at"))
    spans = validity_intervals(entries)
    # Hosts repeat in captures, so the domains are matched once per host.
    hosts = rows.select("host").where("host != ''").distinct()
    spans = (hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain")).join(spans, "domain")
             .withColumnRenamed("host", "listed_host"))
    active = ((F.col("host") == F.col("listed_host")) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    found = rows.select("host", "fetched_at").distinct().join(spans, active)
    best = F.max_by(F.struct("domain", "valid_from", "valid_to"), F.length("domain"))
    # Domains of one host that hold at once differ in length, so the choice has no ties.
    entries = found.groupBy("host", "fetched_at").agg(best.alias("entry"))
    return rows.join(entries, ["host", "fetched_at"], "left").select(F.col("id").alias(id_col), "host", "fetched_at", F.col("entry").isNotNull().alias("listed"),
                      "entry.domain", "entry.valid_from", "entry.valid_to")
