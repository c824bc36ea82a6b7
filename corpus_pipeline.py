"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

Stages take null and empty texts, very long ones and empty tables.  Rows without an id can't be told apart, so no stage
removes them.  Rows that repeat an id are copies, of which one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsframe.llm import decontaminate, neardup, packing, pii, toxicity
from oddsframe.llm.tables import stored

#: A document goes when it is toxic with at least this chance.
REJECT_TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the labelled ones among them, does not find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    toxic = stored(toxicity.score(docs, model).where(f"score >= {REJECT_TOXIC}").select("doc_id").distinct(), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    copies = stored(neardup.duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct(), "copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    # Only rows of repeated ids are shuffled with their texts.
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; the environment variable SURROGATE_KEY keys them."""
    return pii.with_surrogates(docs, os.environ.get("SURROGATE_KEY", "rotate-me")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of sequences of 1,024; TOKENIZER_DIR names the folder of vocabulary files."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
