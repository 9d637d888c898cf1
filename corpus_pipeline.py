"""From raw documents to token ids: the stages of a training corpus.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written to shared storage and read back as the next stage's documents.  All
stages but the last return the columns of ``documents``:

1. quality: documents that the co-trained classifier rejects go;
2. exact copies: of equal texts one stays;
3. near copies: of each class of similar texts one stays;
4. mixing: pieces of documents are taken, some repeatedly, so that sources reach their weights;
5. encoding: the token ids of every piece, and the text they decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import bpe_chunks, cotraining, jaccard_join, source_mix, stream_dedup
from feedmill.llm.common import read_table, run_dir, saved


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return cotraining.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return stream_dedup.drop_copies(docs, run_dir(spark, "pipeline-exact"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return jaccard_join.one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that the mix of sources takes, with their own lengths."""
    return source_mix.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe_chunks.encoded_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before it kept."""
    folder, docs = run_dir(spark, "corpus-pipeline"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
