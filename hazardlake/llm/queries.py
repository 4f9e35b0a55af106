"""Jobs over the tables of one data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.chunk_codes import encode_documents
from hazardlake.llm.id_files import read_token_ids, write_token_ids
from hazardlake.llm.language_model import score_documents
from hazardlake.llm.near_copies import near_copies
from hazardlake.llm.packing import pack_documents
from hazardlake.llm.secret_scan import find_secrets
from hazardlake.llm.source_mix import mix_sources
from hazardlake.llm.token_groups import align_documents, weigh_links
from hazardlake.llm.top_products import top_products
from hazardlake.llm.toxic_passages import fit_toxic_model, toxic_passages
from hazardlake.llm.vector_links import link_vectors
from hazardlake.session import work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document to files in doc_id order, read them back and list each document's place and checksum."""
    path = work_dir(spark, "token-ids")
    write_token_ids(_table(spark, sf_dir, "documents"), tokenizer_path(), path)
    return read_token_ids(spark, path).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece with its place and checksum."""
    placed = pack_documents(_table(spark, sf_dir, "documents"), tokenizer_path())
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find secrets in every document: counts, a digest of the three basic kinds' spans, and all spans."""
    texts = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    basic = "filter(spans, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return find_secrets(_table(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.expr(f"sha2(array_join({texts.format(basic)}, ','), 256)").alias("base_sha256"),
        F.expr(f"array_join({texts.format('spans')}, ',')").alias("spans"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    return mix_sources(_table(spark, sf_dir, "documents"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles overlap by 80% or more."""
    return near_copies(_table(spark, sf_dir, "documents"), width=2)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the documents, by the checksum of their id, teaches nothing."""
    held_out = F.expr("pmod(crc32(cast(doc_id as string)), 3) = 1")
    docs = _table(spark, sf_dir, "documents")
    model = fit_toxic_model(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return toxic_passages(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                         F.expr("cast(score >= 0.7 as int)").alias("predicted"), "passages")


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.98 or more and name their groups."""
    return link_vectors(_table(spark, sf_dir, "embeddings"))


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner product, in steps of 1/1024 per component."""
    whole = "transform(embedding, x -> cast(floor(1024 * cast(x as double)) as bigint)) as embedding"
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = _table(spark, sf_dir, "embeddings").where(finite).selectExpr("vec_id", whole)
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the documents, by the checksum of their id, is not learned from."""
    held_out = "pmod(crc32(cast(doc_id as string)), 5) = 1"
    return score_documents(_table(spark, sf_dir, "documents"), f"not ({held_out})").select(
        "doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def reencoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and list their number and a digest of both."""
    return encode_documents(_table(spark, sf_dir, "documents"), tokenizer_path(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.expr("sha2(array_join(ids, ','), 256)").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every document, and weigh the links between them by the documents that hold them."""
    aligned = align_documents(_table(spark, sf_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
