"""Removing lines that many sites repeat.

A line's spread is the number of distinct sites it occurs on.  Short lines
may agree by chance and go only if many sites have them; a long passage on a
few sites is a copy.  Each line
hash gets a HyperLogLog sketch of its sites; sketches merge in the shuffle,
so a line that half the corpus repeats costs one sketch per task.  Lines
whose estimate lies too near the threshold to decide get an exact distinct
count.  One occurrence of every removed line stays (in the smallest document
id), so no text vanishes from the corpus as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.llm.shared import stored


#: Groups into which the occurrences of one line are dealt, so that no task gets all of a very common one.
SPREAD = 32


def join_lines(lines: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """``lines`` joined by ``line`` to ``chosen``, which has each line once and is copied to every group.

    ``chosen`` grows with the corpus and Spark sizes it without its copies, so it is never broadcast."""
    group = F.pmod(F.xxhash64("doc", "version", "at"), F.lit(SPREAD))
    copies = chosen.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return lines.withColumn("group", group).join(copies.hint("merge"), ["line", "group"], how).drop("group")


def wide_lines(lines: DataFrame, sketch_bits: int = 10) -> DataFrame:
    """Hashes (``line``) of the lines found on at least ``min_sites`` (a column, the same for
    all rows of a line) distinct ``site`` values.

    ``sketch_bits``: a sketch has 2^bits registers, and so a standard error of
    1.04 / sqrt(2^bits).  Estimates within four errors (and at least one site)
    of the threshold are replaced by exact counts."""
    band = F.greatest(F.lit(1.0), F.lit(4 * 1.04 / math.sqrt(2 ** sketch_bits)) * F.col("min_sites"))
    estimates = (lines.groupBy("line", "min_sites")
                 .agg(F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sketch"))
                 .select("line", "min_sites", F.hll_sketch_estimate("sketch").alias("sites"))
                 .where(F.col("sites") >= F.col("min_sites") - band))
    estimates = stored(estimates, "line-spread")
    clear = estimates.where(F.col("sites") > F.col("min_sites") + band).select("line")
    near = estimates.where(F.col("sites") <= F.col("min_sites") + band).select("line")
    exact = (join_lines(lines, near, "left_semi").select("line", "min_sites", "site").distinct()
             .groupBy("line", "min_sites").count().where(F.col("count") >= F.col("min_sites")).select("line"))
    return clear.unionByName(exact)


def remove_wide_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                      min_sites: int = 10, sketch_bits: int = 10, drop_emptied: bool = False,
                      long_words: int = 50, long_min_sites: int = 3) -> DataFrame:
    """``docs`` with cross-site lines removed from ``text``, and ``lines_removed`` (int) added.

    A line goes if it is on ``min_sites`` sites, one of more than ``long_words``
    words if it is on ``long_min_sites``.  Lines end at ``\\n`` and are compared without surrounding white space by
    their XXH64.  Blank lines are never counted or removed.  A NULL site is no
    site.  Documents with a NULL or empty text are returned as they are; rows
    repeated with the same id and text are treated alike.  ``drop_emptied``
    leaves out documents of which nothing but white space is left after a
    removal.  Other columns are kept; one named ``lines_removed`` is replaced.
    """
    docs = docs.drop("lines_removed")
    lines = (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), F.col(site).cast("string").alias("site"),
                         F.posexplode(F.split(text, "\n")).alias("at", "content"))
             .select("doc", "version", "site", "at", F.trim(F.regexp_replace("content", r"[\t\r\f]+", " ")).alias("content"))
             .where("content != ''")
             .select("doc", "version", "site", "at", F.xxhash64("content").alias("line"),
                     F.when(F.size(F.split("content", " +")) > long_words, min(long_min_sites, min_sites)).otherwise(min_sites).alias("min_sites")))
    lines = stored(lines, "lines")
    wide = stored(wide_lines(lines, sketch_bits), "wide-lines")
    places = join_lines(lines.drop("min_sites"), wide, "left_semi")
    first = places.groupBy("line").agg(F.min(F.struct("doc", "version", "at")).alias("first"))
    extra = (join_lines(places, first, "inner")
             .where(~F.struct("doc", "version", "at").eqNullSafe(F.col("first")))
             .groupBy(F.col("doc"), F.col("version"))
             .agg(F.collect_set("at").alias("places")))
    at = extra["places"]
    joined = docs.join(extra, docs[doc_id].eqNullSafe(extra["doc"]) & (F.xxhash64(docs[text]) == extra["version"]), "left")
    left = F.array_join(F.filter(F.split(docs[text], "\n"), lambda _, i: ~F.array_contains(at, i)), "\n")
    cleaned = F.when(at.isNull(), docs[text]).otherwise(left)
    removed = F.coalesce(F.size(at), F.lit(0))
    result = joined.select(*[cleaned.alias(c) if c == text else docs[c] for c in docs.columns],
                           F.when(at.isNull(), 0).otherwise(removed).alias("lines_removed"))
    if drop_emptied:
        result = result.where((F.col("lines_removed") == 0) | F.col(text).rlike(r"\S"))
    return result
