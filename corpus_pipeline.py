"""From raw documents to token ids: five stages, each written before the next one reads it.

1. quality: documents that the weighed rules reject go;
2. near_duplicates: one document of each group of near copies stays;
3. decontamination: documents with a benchmark passage go;
4. secrets: secret values in the texts are masked;
5. tokens: the texts are encoded, and token ids are added to the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlift.llm.bpe import encode_documents
from churnlift.llm.decontamination import drop_contaminated
from churnlift.llm.near_duplicates import drop_near_duplicates
from churnlift.llm.quality import keep_fit_documents
from churnlift.llm.secrets import mask_secrets
from churnlift.session import work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_fit_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmark),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result stays in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = work_dir(spark, "corpus", unique=True)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
