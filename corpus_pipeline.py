"""Turn a table of documents into token ids for training a language model.

Toxic documents go, one document of each group of near duplicates stays, documents that contain
benchmark items go, personal data is masked, and what is left is encoded.  Each stage is a function
(spark, documents, tables folder) -> DataFrame and gets what the one before it kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.byte_pairs import encode_documents
from cellgauge.llm.decontamination import drop_leaked
from cellgauge.llm.labelled import training_sample
from cellgauge.llm.lineage import shared_folder
from cellgauge.llm.near_duplicates import deduplicate
from cellgauge.llm.personal_data import fit_personal_data, mask_personal_data
from cellgauge.llm.toxicity import TRAINING_ROWS, fit_toxicity, keep_harmless
from cellgauge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labels finds harmless."""
    return keep_harmless(docs, fit_toxicity(training_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", TRAINING_ROWS)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts, that with the smallest id."""
    return deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data masked; n_chars follows the new texts."""
    masked = mask_personal_data(docs, fit_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's rows are written as Parquet to a new folder in the session's shared checkpoint
    folder and read again, so that no stage is computed twice.  Once the next stage is written, the
    folder is removed; that of the last one stays.
    """
    folder, docs, before = f"{shared_folder(spark)}/corpus-{uuid4().hex}", read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            written = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{before}")
            written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)
        before = name
    return docs
