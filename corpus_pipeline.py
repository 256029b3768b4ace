"""From raw documents to packed training sequences, in stages that each read what the last one kept.

Every stage but the last returns the columns of ``documents``; `run` stores each result in the shared
checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.llm.decontamination import contaminated
from lateflow.llm.languages import UNKNOWN, fit_filters, language
from lateflow.llm.near_duplicates import near_duplicates
from lateflow.llm.packing import pack_documents
from lateflow.llm.quality import fit_lines, quality
from lateflow.llm.queries import table
from lateflow.llm.samples import labelled_texts
from lateflow.llm.storage import saved


def good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, as the labelled ones show."""
    learnt = labelled_texts(documents, table(spark, data_dir, "labels"), "quality", size=4000)
    return documents.where(quality(F.col("text"), fit_lines(learnt)) >= 0.3)


def known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language."""
    filters = fit_filters(documents.select("text", "lang"))
    return documents.where(language(F.col("text"), filters)["lang"] != UNKNOWN)


def without_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Of rows with equal doc_id and text one stays. A document without a doc_id gets one from its text, above
    2 ** 62, so that it is compared like any other, gives way to a copy that has its own, and can be told
    apart in later stages.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    named = documents.withColumn("doc_id", F.coalesce("doc_id", made))
    copies = near_duplicates(named, size=5, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    return named.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(documents.columns)


def without_benchmark(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(documents, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def packed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The remaining texts as pieces of 1024-token sequences, with their token ids; no text can end a document early."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), special_as_text=True)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near duplicates", without_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    documents = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        documents = saved(stage(spark, documents, data_dir))
    return STAGES[-1][1](spark, documents, data_dir)
