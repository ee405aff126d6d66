"""Turn raw documents into token ids for model training.

Each stage works on all documents that the one before it kept:
low-quality documents go, one of each group of near duplicates stays, secrets are blanked out, sources are mixed to
their target weights, and the mix is encoded.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.llm import bpe, mixing, quality, secret_scan, shingle_join
from parkline.llm.text import table
from parkline.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from ``labels``; NULL and empty texts fail them."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.one_of_each(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by the kind of credential."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents dealt to the target weight of their source: some are repeated, some cut or left out."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their text but with its token ids, packed as unsigned 32-bit integers."""
    coded = bpe.encode(docs, bpe.read_ranks(bpe.rank_file()))
    return coded.select("row.*", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored as a table and read by the next."""
    docs = table(spark, folder, "documents")
    root = table_path(spark, f"corpus/{uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
