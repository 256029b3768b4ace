"""The corpus operators applied to the stored tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.llm.collocations import collocations
from lateflow.llm.decontamination import contaminated
from lateflow.llm.hard_negatives import hard_negatives, scaled
from lateflow.llm.languages import fit_filters, language
from lateflow.llm.mixing import mix, word_count
from lateflow.llm.near_duplicates import near_duplicates
from lateflow.llm.packing import pack_documents
from lateflow.llm.pages import fit_scores, main_text
from lateflow.llm.quality import fit_lines, quality
from lateflow.llm.samples import labelled_texts
from lateflow.llm.sharding import reshard
from lateflow.llm.toxicity import fit_examples, toxicity
from lateflow.llm.urls import judge, parse_rule


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent or more."""
    return near_duplicates(table(spark, data_dir, "documents"), size=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences, each piece with a digest of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(table(spark, data_dir, "documents"), tokenizer, carry={"ids_crc32": F.crc32("ids")})
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def held_out(parts: int, rest: int) -> Column:
    """Documents that no model of these queries learns from, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == rest, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that aren't held out."""
    documents = table(spark, data_dir, "documents")
    filters = fit_filters(documents.where(~held_out(3, 1)).select("text", "lang"))
    found = documents.select("doc_id", held_out(3, 1).alias("held_out"), language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), "found.score")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents moved from their files' shards to eight shards of equal bytes."""
    documents = table(spark, data_dir, "documents")
    present = F.pmod(F.crc32(F.col("_metadata.file_name")), F.lit(8))
    placed = reshard(documents.select("doc_id", "text", present.alias("present")), F.col("present"), shards=8)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of held-out documents are not learnt from."""
    documents = table(spark, data_dir, "documents")
    learnt = labelled_texts(documents, table(spark, data_dir, "labels").where(~held_out(5, 0)), "quality", size=4000)
    model = fit_lines(learnt.select("text", "quality"))
    scores = documents.select("doc_id", held_out(5, 0).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its nearest labelled examples; held-out documents are not among them."""
    documents = table(spark, data_dir, "documents")
    learnt = labelled_texts(documents, table(spark, data_dir, "labels").where(~held_out(5, 0)), "toxic", size=8000)
    scores = toxicity(documents, fit_examples(learnt.select("doc_id", "text", "toxic"), documents))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


#: Pages of these hosts and paths are taken or left out whatever links say.
URL_RULES = [
    parse_rule("org/", allow=True),
    parse_rule("example.org/es/", allow=False),
    parse_rule("example.org/en/1", allow=False),
    parse_rule("com/fr/", allow=True),
    parse_rule("com/de/", allow=False),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by rule or else by their host's trust."""
    return judge(table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    return main_text(pages, fit_scores(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of half as many words again, with sources weighing 5, 2 and 1 in turn."""
    mixed = mix(table(spark, data_dir, "documents"), word_count(F.col("text")), weights=[5, 2, 1], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of five positives of every 50th vector; every seventh row has the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), scaled(F.col("embedding")).alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)
