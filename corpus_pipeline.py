"""From raw documents to training sequences: filter, de-duplicate and pack a corpus.

Each stage takes (spark, docs, tables) and returns a DataFrame; `run` writes every stage's result as
Parquet and reads it back as the next one's documents. All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselrisk.llm import jobs, packing, repeats, rules, simhash
from vesselrisk.llm.classifier import quality_score
from vesselrisk.llm.storage import corpus_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text the quality classifier, fitted on the labels of `tables`, accepts."""
    return docs.where(quality_score(docs, jobs.quality_weights(spark, tables, docs)) >= jobs.QUALITY_THRESHOLD)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    signalled = docs.select(F.struct("*").alias("document"), rules.text_signals("text").alias("signals"))
    return jobs.judged_by_rules(written(signalled)).where("kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; documents without an id stay."""
    found = simhash.near_duplicates(docs, shingle=3, distance=2)
    return docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the 13-word passages that an earlier document holds too."""
    kept = repeats.remove_repeats(docs, window=13)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents with their tokens and their place in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"), size=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Packed training sequences of the documents in `tables`."""
    docs = corpus_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
