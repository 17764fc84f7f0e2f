"""URL filtering against a list of host and path rules.

A rule names a host, with its subdomains, and the start of a path. Each URL is
expanded into the host suffixes and path prefixes that a rule could name. These
expressions meet the rules in an equi-join on a short prefix of their digest,
and the full digest confirms the match. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_CHARS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    Returns page_id, host, path, rule (host and path of the rule that decides,
    else null) and verdict (that rule's, else ``default``), one row per row of
    ``pages``. A rule's path begins with ``/`` and ends with it, and fits the
    paths that start with it. Of rules of equal length, a block wins. A null URL
    or one without ``://`` has an empty host and path, which no rule fits.

    URLs are expanded only as deep as the longest rule's host and path, so an
    odd URL with thousands of slashes or dots gets no more expressions.
    """
    known = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").where("path like '/%' and path like '%/'")
    depth = known.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, folders = (depth[0] or 1), (depth[1] or 2) - 1
    listed = known.withColumn("digest", _digest(F.col("host"), F.col("path"))).select(
        F.substring("digest", 1, HASH_CHARS).alias("short"), F.col("digest").alias("rule_digest"),
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"),
    )

    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Pages of one host and folder get one verdict, so each such place is judged once.
    place = F.substring_index("host", ".", -labels).alias("tail"), F.substring_index("path", "/", folders + 1).alias("head")
    places = parsed.select(*place).distinct()
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda i: F.call_function("substring_index", F.col("tail"), F.lit("."), -i)))
    prefix = F.explode(
        F.transform(
            F.sequence(F.lit(1), F.lit(folders)),
            lambda i: F.when(F.size(F.split("head", "/")) > i, F.concat(F.call_function("substring_index", F.col("head"), F.lit("/"), i), F.lit("/"))),
        )
    )
    tried = places.withColumn("suffix", suffix).withColumn("prefix", prefix).where("prefix is not null").distinct()
    tried = tried.withColumn("digest", _digest(F.col("suffix"), F.col("prefix"))).withColumn("short", F.substring("digest", 1, HASH_CHARS))
    fits = tried.join(listed, "short").where("digest = rule_digest")
    best = F.max(F.struct(F.length("rule").alias("n"), F.col("rule_verdict").eqNullSafe("block").alias("b"), "rule", "rule_verdict")).alias("best")
    judged = fits.groupBy("tail", "head").agg(best)
    return parsed.withColumns({"tail": place[0], "head": place[1]}).join(judged, ["tail", "head"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
