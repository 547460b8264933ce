"""From raw documents to training tokens, stage by stage.

Bad documents go first, then exact copies and near copies; what is left is mixed
to the sources' target weights and encoded.  Every stage reads what the one
before has written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starvote.llm import bpe, exact_dedup, mixing, near_dedup, quality
from starvote.session import shared_dir
from starvote.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return quality.keep_good(docs, quality.learn_document_quality(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: 5-word shingles, similarity 0.8."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    return bpe.encode_texts(docs, bpe.Vocabulary.read(path)).withColumn(
        "n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [("quality", keep_good), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("mix", mix), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes a Parquet table in the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
