"""Cleaning a training corpus in five stages.

``documents`` go through the stages in order.  Each stage works on everything
that the one before kept, and its result is written before the next starts:
a lost machine repeats one stage at most.

1. quality: documents that the quality ranking rejects go.
2. lines: lines that ten or more sources repeat (of over 50 words: three or
   more) go, but for one occurrence;
   a document of which nothing else is left goes too.
3. near duplicates: of each group of near copies, one document stays.
4. decontamination: documents with a passage of the benchmark go.
5. subwords: the remaining texts are encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfin.llm.decontamination import remove_contaminated
from marketfin.llm.line_dedup import remove_wide_lines
from marketfin.llm.quality import learn_quality, quality_score
from marketfin.llm.queries import subword_model
from marketfin.llm.shared import stored
from marketfin.llm.simhash_dedup import remove_near_duplicates
from marketfin.llm.subword import encode_texts


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_wide_lines(docs, drop_emptied=True).drop("lines_removed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs, subword_model())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("subwords", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in ``sf_dir`` after all stages: id, subword pieces and whether they decode to the text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
