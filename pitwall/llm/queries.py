"""The training-data jobs: each reads its whole table below `root` and returns the operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.chunk_recipes import exact_copies
from pitwall.llm.importance import importance_sample
from pitwall.llm.language import with_language
from pitwall.llm.licences import find_licences
from pitwall.llm.line_cleaning import clean_lines
from pitwall.llm.mixing import mix_sources, word_count
from pitwall.llm.packing import pack_documents
from pitwall.llm.sharding import shard_by_bytes
from pitwall.llm.shingle_join import similar_documents
from pitwall.llm.surrogates import with_surrogates
from pitwall.llm.toxicity import toxicity_scores
from pitwall.llm.vector_graph import near_vectors
from pitwall.llm.wordgrams import held_out
from pitwall.sources.landed import table_path

SHARDS = 40
#: Session setting with the secret key of surrogates; set your own before sharing results.
KEY_CONF = "pitwall.surrogate.key"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def word_tokenizer() -> str:
    """The lower-casing word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    key = spark.conf.get(KEY_CONF, "pitwall")
    return with_surrogates(_table(spark, root, "documents").select("doc_id", "text"), key)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shingle count and group of near-copies."""
    return similar_documents(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(_table(spark, root, "documents"), word_tokenizer(), with_ids=False).drop("ids")


def licences_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(_table(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and place in it; `law` says what is balanced."""
    return shard_by_bytes(_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = _table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score."""
    return toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's links to near-duplicates of its label, and its group."""
    return near_vectors(_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language."""
    return with_language(_table(spark, root, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"),
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts and the row that stays."""
    return exact_copies(_table(spark, root, "documents"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likeness to the benchmark's words, and a tenth of the documents drawn by it."""
    drawn = importance_sample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's line and word counts, and whether it is kept after its lines are cleaned."""
    return clean_lines(_table(spark, root, "documents"), with_text=False).drop("clean_text", "failed_lines")
