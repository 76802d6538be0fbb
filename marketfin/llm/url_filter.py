"""Block and allow rules for URLs, by a sort-merge range join.

A host with its labels reversed ("net.example.www.") starts with the reversed
host of every domain above it, so a rule covers one interval of the sorted
hosts, and intervals nest or are disjoint.  Rules and URLs are sorted
together; one pass over a stretch of the order keeps the rules that cover
the current host on a stack.  Rules are copied to every stretch that their
interval touches; URLs go to one, and a host with very many URLs is cut
between several.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.llm.decontamination import LOWER, UPPER
from marketfin.llm.shared import ordered_parts

LAST = "\U0010FFFF"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (block or allow).  A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The longest fitting rule wins (host and path together, then the longer
    host; of equal rules, block).  ``rule`` is the winner's host and path, NULL
    if none fits; the verdict is then ``otherwise``.  A NULL URL or one without
    ``://`` has an empty host and path.  Repeated rows are judged one by one,
    and other columns are not read.
    """
    urls = (pages.select(F.col(page_id).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
            .withColumn("key", reversed_host(F.col("host")))
            .withColumn("place", F.concat("key", "path", F.lit(" "), F.hex(F.xxhash64("id")))))
    part, cuts = ordered_parts(urls, "place")
    rows = urls.select(part("place").alias("part"), "key", F.lit(1).alias("kind"), "id", "host", "path",
                       F.lit(None).cast("string").alias("verdict"))
    covering = (rules.select("host", "path", "verdict", reversed_host(F.col("host")).alias("key"))
                .withColumn("part", F.explode(F.sequence(part("key"), part(F.concat("key", F.lit(LAST)))))))
    covering = covering.select("part", "key", F.lit(0).alias("kind"), F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
                               "host", "path", "verdict")
    order = (covering.unionByName(rows).repartitionByRange(len(cuts) + 1, "part").sortWithinPartitions("part", "key", "kind"))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
        at = -1
        for batch in batches:
            found = []
            for part_, key, kind, id_, host, path, verdict in batch.itertuples(index=False, name=None):
                if part_ != at:
                    stack, at = [], part_
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind:
                    found.append((id_, host, path, *best_rule(stack, path, otherwise)))
                else:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    held = stack[-1][1].get(path)
                    stack[-1][1][path] = held if held and held[1] == "block" else (host + path, verdict)
            yield pd.DataFrame(found, columns=["id", "host", "path", "rule", "verdict"])

    kind = urls.schema["id"].dataType.simpleString()
    return (order.mapInPandas(sweep, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", page_id))


def best_rule(stack: list, path: str, otherwise: str) -> tuple[str | None, str]:
    """The longest rule on the stack whose path begins ``path``, and its verdict."""
    best, most = (None, otherwise), (-1, -1)
    for key, paths in stack:
        for size in {len(p) for p in paths} if len(paths) > 1 else map(len, paths):
            rule = paths.get(path[:size])
            if rule and (len(rule[0]), len(key)) > most:
                best, most = rule, (len(rule[0]), len(key))
    return best
