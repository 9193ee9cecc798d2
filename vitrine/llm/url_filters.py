"""Judge web captures by the URL lists that were in force when they were fetched.

Lists change: a rule is added, turned around and taken off again. Each dated entry becomes an interval that
ends with the next entry for the same rule, and an as-of join finds the entries active at each fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rule_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which a rule holds: ``rule, action, valid_from, valid_to`` (null: still valid).

    ``entries`` has ``rule, action, listed_at``. ``block`` and ``allow`` begin an interval; any other action
    only ends the one before. Of entries with the same rule and time, ``block`` holds. Entries without a
    rule or time are ignored.
    """
    dated = entries.where("rule is not null and listed_at is not null").groupBy(
        F.lower("rule").alias("rule"), F.col("listed_at").alias("valid_from")
    )
    settled = dated.agg(
        F.max(F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)).alias("rank")
    )
    later = F.lead("valid_from").over(Window.partitionBy("rule").orderBy("valid_from"))
    return settled.withColumn("valid_to", later).where("rank > 0").select(
        "rule", F.when(F.col("rank") == 2, "block").otherwise("allow").alias("action"), "valid_from", "valid_to"
    )


def rules_for(url: Column) -> Column:
    """Every rule that can match ``url``: its host, the domains above it, and the host with each leading path."""
    bare = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?", "")
    host = F.rtrim(F.lower(F.regexp_extract(bare, r"^([^/?#:]*)", 1)), F.lit("."))
    names = F.split(host, r"\.")
    path = F.regexp_extract(bare, r"^[^/?#]*/([^?#]*)", 1)
    steps = F.filter(F.split(F.lower(path), "/"), lambda x: x != "")
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked, rule`` to ``captures`` (with ``url, fetched_at``), by the entries active at fetch time.

    The longest matching rule in force decides. A capture that no rule matches is not blocked, nor is one
    without a URL or time; its ``rule`` is null. Every distinct URL and time is judged once, and all rows stay.
    """
    seen = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = seen.select("url", "fetched_at", F.explode(rules_for(F.col("url"))).alias("rule"))
    active = asked.join(rule_intervals(entries), "rule").where(
        "fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)"
    )
    deciding = active.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "action")).alias("_deciding")
    )
    judged = captures.join(deciding, ["url", "fetched_at"], "left")
    return judged.select(
        *(captures[c] for c in captures.columns if c not in ("blocked", "rule")),
        F.coalesce(F.col("_deciding.action") == "block", F.lit(False)).alias("blocked"),
        F.col("_deciding.rule").alias("rule"),
    )
