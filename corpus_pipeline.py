"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. It is written as
Parquet and read again before the next stage, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.chunk_recipes import without_exact_copies
from pitwall.llm.language import with_known_language
from pitwall.llm.mixing import mixed_documents
from pitwall.llm.packing import pack_documents
from pitwall.llm.queries import word_tokenizer
from pitwall.llm.shingle_join import keep_one_of_each
from pitwall.llm.storage import stored
from pitwall.sources.landed import table_path


def keep_named_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, the one with the largest doc_id stays."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-copies, the one with the least doc_id stays."""
    return keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of token ids."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("keep named languages", keep_named_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near-copies", drop_near_copies),
    ("mix to weights", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below `root`."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
