"""The operators applied to a folder of Parquet tables.

Every function takes the session and the folder and returns one row per row
of the table it judges.  The parameters here are the production ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfin.llm.conversation_repair import repair_conversations, summarise_repairs
from marketfin.llm.decontamination import find_contamination
from marketfin.llm.embedding_dedup import linked_vectors
from marketfin.llm.language_id import identify_language
from marketfin.llm.licence_scan import scan_licences
from marketfin.llm.line_dedup import remove_wide_lines
from marketfin.llm.page_text import extract_text
from marketfin.llm.periodic_runs import periodic_runs
from marketfin.llm.quality import learn_quality, quality_score
from marketfin.llm.shared import split_by_crc
from marketfin.llm.simhash_dedup import near_duplicates
from marketfin.llm.subword import encode_texts
from marketfin.llm.toxicity import score_toxicity
from marketfin.llm.url_filter import judge_urls

#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat, long ones three or more."""
    return remove_wide_lines(_table(spark, folder, "documents"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at cosine 0.95."""
    return linked_vectors(_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(_table(spark, folder, "pages"))


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Scores with the fold that was not learned from, and the decision at 0.5."""
    return scores.select("doc_id", (split_by_crc("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    training = split_by_crc("doc_id", 5) != 0
    return _judged(score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), training), 5, 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    training = split_by_crc("doc_id", 3) != 1
    documents = _table(spark, folder, "documents")
    model = learn_quality(documents, _table(spark, folder, "labels"), training)
    return _judged(documents.select("doc_id", quality_score(model, F.col("text")).alias("score")), 3, 1)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    found = identify_language(documents, split_by_crc("doc_id", 4) != 2)
    return found.select("doc_id", (split_by_crc("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def subword_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled subword segmentation of every document."""
    return encode_texts(_table(spark, folder, "documents"), subword_model())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and texts in every document, with their labels."""
    found = scan_licences(_table(spark, folder, "documents"))

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"), "score")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of the conversations in ``turns`` and their cheapest repair, for every id in ``conversations``."""
    return summarise_repairs(repair_conversations(turns), conversations)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the one with the most repeats, and digests of all runs
    and of the text without the repeats."""
    found = periodic_runs(documents)
    ratio = lambda run, other: run["length"] * other["period"] > other["length"] * run["period"]
    most = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(ratio(run, best), run).otherwise(best))
    strongest = F.when(F.size("runs") > 0, most)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
