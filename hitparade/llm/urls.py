"""URL filtering with allow and block rules looked up by hash.

A rule names a host (with all its subdomains) and the start of a path. Each URL
is expanded into the host-suffix and path-prefix expressions that a rule could
have, and these are joined with the rules on a few digits of their SHA-256
digest. The rules that share these digits arrive as one array, in which the full
digests are compared. Of the rules that fit a URL the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_frame(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``(rule, verdict)`` rows from pairs such as ``("block", "example.org/es/")``."""
    return spark.createDataFrame([(rule, verdict) for verdict, rule in rules], "rule string, verdict string")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``rule`` (host, then path) and ``verdict``. The longest
    fitting rule wins, between equally long ones the longer host, and then
    ``block``. A URL that no rule fits, null included, has a null rule and the
    ``default`` verdict. Equal URLs are judged once. Columns of ``urls`` with
    these names are replaced.
    """
    known = rules.where(F.col("rule").isNotNull()).select(
        F.col("rule").alias("_rule"),
        F.col("verdict").alias("_verdict"),
        F.sha2("rule", 256).alias("_rule_digest"),
        F.length(F.regexp_extract("rule", r"^[^/]*", 0)).alias("_host_size"),
        F.length(F.regexp_extract("rule", r"^[^/]*(.*)$", 1)).alias("_path_size"),
    )
    # Path prefixes are only formed in lengths that some rule has; there are no more of these than a path has characters.
    sizes = known.agg(F.sort_array(F.collect_set("_path_size")).alias("_sizes"))
    distinct = urls.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    split = distinct.select("_url", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path"))
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    expressions = (
        split.join(F.broadcast(sizes))
        .withColumn("_suffix", F.explode(suffixes))
        .withColumn("_size", F.explode(F.filter("_sizes", lambda n: n <= F.length("_path"))))
        .select("_url", F.sha2(F.concat("_suffix", F.expr("left(_path, _size)")), 256).alias("_digest"))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    rank = F.struct(F.length("_rule"), "_host_size", (F.col("_verdict") == "block").cast("int"), "_rule", "_verdict")
    listed = known.groupBy(short("_rule_digest").alias("_prefix")).agg(F.collect_list(F.struct(F.col("_rule_digest").alias("digest"), rank.alias("rank"))).alias("_listed"))
    met = expressions.withColumn("_short", short("_digest")).join(listed, F.col("_short") == F.col("_prefix"))
    fitting = F.filter("_listed", lambda r: r["digest"] == F.col("_digest"))
    best = met.groupBy("_url").agg(F.max(F.array_max(F.transform(fitting, lambda r: r["rank"]))).alias("_best")).where("_best IS NOT NULL")
    # Null-safe, so that both sides get a shuffle of their own and frequent URLs can be split.
    judged = urls.join(best, urls[url].eqNullSafe(best["_url"]), "left")
    return judged.withColumns(
        {
            "host": url_host(F.col(url)),
            "path": url_path(F.col(url)),
            "rule": F.col("_best._rule"),
            "verdict": F.coalesce("_best._verdict", F.lit(default)),
        }
    ).drop("_url", "_best")
