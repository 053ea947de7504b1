"""URL allow and block rules, matched by hashed host-suffix and path-prefix
expressions.

A rule is a host, a path and a verdict.  It fits its host and all subdomains
when the URL's path starts with the rule's path.  Each distinct (host, path)
is expanded into the few expressions that could equal a rule, the expressions
are joined to the rules on a short hash prefix, and a candidate counts only if
the full digests agree.  Everything is a built-in Spark expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest used as join key.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns host, path and verdict.  The longest fitting rule
    wins; of two equally long ones the longer host, then the greater verdict
    string (``block`` over ``allow``).  Rows that no rule fits have a null
    rule and the ``default`` verdict.  Every input row comes back once,
    repeats included; input columns named like an output column are replaced.

    Rules are expanded by shape (number of host labels, path length), so a URL
    yields at most one expression per shape that occurs among the rules.
    Distinct (host, path) pairs are judged once; Spark picks the join for the
    rules by their size and splits hot keys.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else pages
    pages = pages.withColumns({"host": host, "path": path})

    labels = F.size(F.split("host", r"\.", -1))
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        labels.alias("labels"), F.length("path").alias("chars"))
    shapes = keyed.select("labels", "chars").distinct().collect()
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    shape_list = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars")) for s in shapes])

    fitting = F.filter(shape_list, lambda s: (s["labels"] <= labels) & (s["chars"] <= F.length("path")))
    expression = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
        F.substring(F.col("path"), F.lit(1), s["chars"])))
    expressions = (pages.select("host", "path").distinct()
                   .select("host", "path", F.explode(expression).alias("expression"))
                   .withColumn("digest", _digest(F.col("expression"))))
    table = keyed.withColumn("rule_digest", _digest(F.col("rule")))
    judged = (expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
              .join(table.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)), "prefix")
              .where(F.col("digest") == F.col("rule_digest"))
              .groupBy("host", "path")
              .agg(F.max(F.struct(F.length("rule").alias("size"), "host_length", "verdict", "rule")).alias("best")))
    return (pages.join(judged, ["host", "path"], "left")
            .select(*pages.columns, F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
