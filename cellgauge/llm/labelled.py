"""Training samples of labelled documents, and the documents held out from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """At most ``limit`` labelled documents as (text, label), chosen evenly by a hash of their ids.

    Rows without an id or a label are left out.  The choice depends on the ids alone, so the same
    tables give the same sample however they are partitioned.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(limit))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample's fixed size bounds what is broadcast.
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
