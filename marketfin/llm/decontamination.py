"""Finding and removing benchmark passages in training text.

The benchmark items' word windows form a hash set that is sent to every
task.  One scan of the documents cuts them into windows of the same lengths
and probes the set; Spark's hash join compares the whole window text after
the hash, so a hit is a verified one.

A word is a run of letters a-z (A-Z lower-cased), digits and non-ASCII
characters.  A window is ``size`` consecutive words of an item; an item with
fewer words is one shorter window, and one without words has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither letters nor digits.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
SEPARATOR, WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Words that one generated row carries; longer texts are cut into more rows.
CHUNK = 2000


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    plain = F.translate(text, UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " +"), ""), F.array().cast("array<string>"))


def _windows(parts: Column, length: int, most: int | None = None) -> Column:
    """Structs (at, size, gram) of every window of ``length`` words that starts
    among the first ``most`` words of ``parts``."""
    last = F.size(parts) - length
    if most is not None:
        last = F.least(last, F.lit(most - 1))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("size"),
        F.array_join(F.slice(parts, i + 1, length), " ").alias("gram")))
    return F.when(last >= 0, windows).otherwise(F.array().cast("array<struct<at:int,size:int,gram:string>>"))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      size: int = 10) -> DataFrame:
    """One row per distinct window: ``gram``, its ``size`` and the ``items`` it occurs in."""
    parts = benchmark.select(F.col(item_id).alias("item"), words(F.col(text)).alias("parts"))
    lengths = [F.when(F.size("parts") == n, _windows(F.col("parts"), n)) for n in range(1, size)]
    windows = F.coalesce(*lengths, _windows(F.col("parts"), size))
    return (parts.where(F.size("parts") > 0)
            .select("item", F.explode(windows).alias("w"))
            .groupBy(F.col("w.gram").alias("gram"), F.col("w.size").alias("size"))
            .agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", size: int = 10,
                       broadcast_bytes: int = 64 << 20) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Columns: the document's id, ``text_hash`` (XXH64 of its text), ``n_words``,
    ``hits`` (array of (at, size): windows that occur, ``at`` counted in words
    from 0), ``n_hit`` (words inside any of them) and ``items`` (ids of the
    items concerned, sorted as text).

    The window set is broadcast only if its measured size is at most
    ``broadcast_bytes``; a larger one is joined by a shuffle.  Repeated rows
    (same id and text) give one row.  A NULL or wordless text has no words and
    no hits.  Other columns of ``docs`` are not read.
    """
    grams = benchmark_windows(benchmark, item_id, item_text, size)
    held, lengths = grams.agg(F.sum(F.octet_length("gram") + 32 + 16 * F.size("items")),
                              F.collect_set("size")).first()
    grams = grams.select(F.col("gram").alias("found"), "items")
    grams = F.broadcast(grams) if (held or 0) <= broadcast_bytes else grams.hint("shuffle_hash")

    cut = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"),
                      words(F.col(text)).alias("parts"))
    chunks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("parts") - 1, F.lit(0)), F.lit(CHUNK)),
        lambda at: F.struct(at.alias("start"), F.slice("parts", at + 1, CHUNK + size - 1).alias("part")))
    cut = cut.select("doc", "text_hash", F.size("parts").alias("n_words"), F.explode(chunks).alias("c"))
    # The first entry stands for the chunk itself: it keeps documents without hits.
    itself = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("size"), F.lit(None).cast("string").alias("gram")))
    windows = F.concat(itself, *[_windows(F.col("c.part"), n, CHUNK) for n in sorted(lengths)])
    scanned = (cut.select("doc", "text_hash", "n_words", F.col("c.start").alias("start"), F.explode(windows).alias("w"))
               .select("doc", "text_hash", "n_words", (F.col("start") + F.col("w.at")).alias("at"),
                       F.col("w.size").alias("size"), F.col("w.gram").alias("gram")))
    kept = (scanned.join(grams, F.col("gram") == F.col("found"), "left")
            .where(F.col("items").isNotNull() | F.col("gram").isNull()))
    hit = F.when(F.col("items").isNotNull(), F.struct("at", "size"))
    found = kept.groupBy("doc", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.collect_set(hit).alias("hits"), F.collect_set("items").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))
    ids = F.array_sort(F.array_distinct(F.transform(F.flatten("items"), lambda i: i.cast("string"))))
    return found.select(F.col("doc").alias(doc_id), "text_hash", "n_words", "hits",
                        F.size(covered).alias("n_hit"), ids.alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        spans: bool = False, **options) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    By default a document with a hit goes as a whole.  With ``spans`` only the
    hit words go, with the separators that follow them; a text made of nothing
    else becomes empty.  NULL texts stay as they are.
    """
    found = find_contamination(docs, benchmark, doc_id, text, **options).where("n_hit > 0")
    found = found.select(F.col(doc_id).alias("doc"), F.col("text_hash").alias("hash"), "hits")
    same = docs[doc_id].eqNullSafe(found["doc"]) & (F.xxhash64(docs[text]) == found["hash"])
    if not spans:
        return docs.join(found, same, "left_anti")
    whole, hits = docs[text], found["hits"]
    hit_words = F.flatten(F.transform(hits, lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))
    # Each token is a word with the separators after it; separators before the first word are one more.
    tokens = F.split(whole, f"(?<={SEPARATOR})(?={WORD})")
    lead = F.when(whole.rlike(f"^{SEPARATOR}"), 1).otherwise(0)
    left = F.array_join(F.filter(tokens, lambda _, i: ~F.array_contains(hit_words, i - lead)), "")
    cleaned = F.when(hits.isNull(), whole).otherwise(left)
    return docs.join(found, same, "left").select(*[cleaned.alias(c) if c == text else docs[c] for c in docs.columns])
