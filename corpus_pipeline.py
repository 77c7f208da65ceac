"""From raw documents to packed training sequences, as stages that can each be written, read again and resumed.

Each stage takes the documents that the one before it left and returns
documents with the same columns; the last one returns where every piece of
every document goes.  ``run`` writes each stage's result as Parquet, so a
lost executor never repeats earlier stages, and a run that was stopped can go
on in its folder.

Every stage takes rows as they come: null texts count as empty, repeated rows are
separate documents, an empty table gives an empty result, and columns beyond
those of the documents pass through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridepulse.llm import mixing, packing, quality, secrets, simhash
from ridepulse.session import ensure_checkpoint_dir
from ridepulse.sources.sinks import latest_version_folder, write_version_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out, keep or repeat documents so that sources meet their target weights."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces.

    Stages that an earlier run finished in ``folder`` are read from there; without a folder, a new one in the
    checkpoint folder is used.
    """
    folder = folder or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        finished = latest_version_folder(spark, f"{folder}/{number}")
        path = finished or write_version_folder(f"{folder}/{number}")
        if finished is None:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
