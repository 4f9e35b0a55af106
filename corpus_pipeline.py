"""Prepare the documents table for language model training, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns what it keeps; its result
is written to the shared checkpoint folder and read again as the next stage's
documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.llm.near_copies import near_copies
from hazardlake.llm.packing import pack_documents
from hazardlake.llm.queries import tokenizer_path
from hazardlake.llm.secret_scan import redact_secrets
from hazardlake.llm.source_mix import mixed_documents
from hazardlake.llm.toxic_passages import drop_toxic, fit_toxic_model
from hazardlake.session import materialize, work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic by a model learned from the labels table."""
    return drop_toxic(docs, fit_toxic_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose sets of five-word shingles overlap by 80% or more.

    The smallest doc_id of a group stays, and one row of those that repeat it.
    Documents without words or without a doc_id stay.
    """
    groups = materialize(near_copies(docs, width=5), f"{work_dir(spark, 'groups')}/rows")
    left = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                           f"{work_dir(spark, 'repeated')}/rows")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from every source the share of words that its weight asks for, in whole documents."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("secrets", remove_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
