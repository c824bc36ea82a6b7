"""The text operators over whole tables: each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.llm import alignment, decontaminate, hmm, language, mixing, neardup, packing, pii, quality, ranked, sharding, toxicity
from oddsframe.llm.tables import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first cleaning of all documents: word and repetition counts, and which documents stay."""
    return quality.clean_documents(_table(spark, folder, "documents"), with_text=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held = fold("doc_id", 5) == 0
    model = toxicity.train(toxicity.labelled_texts(docs.where(~held), _table(spark, folder, "labels")))
    return toxicity.score(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learnt from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held = fold("doc_id", 3) == 1
    found = language.identify(docs, language.training_texts(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal bytes, equal texts side by side."""
    text = F.col("text").cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.xxhash64("text").alias("key"))
    return sharding.shard_by_size(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.duplicate_classes(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; ``tokenizers`` is the folder of vocabulary files."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.document_pieces(_table(spark, folder, "documents"), path)
    placed = packing.assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                         "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with that item."""
    return decontaminate.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, folder: str, key: str = "rotate-me") -> DataFrame:
    """All documents with surrogates for personal data; pass a secret ``key`` of your own."""
    return pii.with_surrogates(_table(spark, folder, "documents"), key)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents under a language model learnt from six sevenths of them."""
    return hmm.score_texts(_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 7) == 2))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in two vocabularies, their tokens grouped at shared cuts; ``tokenizers`` is the folder of vocabulary files."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.tiktoken"),
                                  os.path.join(files, "piece_bpe_32k.model"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words, to review possible sources of its answers."""
    return ranked.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, documents labelled good being twice as likely."""
    weight = F.when(F.max("quality") == 1, 2.0).when(F.max("quality") == 0, 0.5)
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(weight.alias("weight"))
    return mixing.mix_sources(_table(spark, folder, "documents"), labels)
