"""Keeping intermediate results in the shared folder, so that lost executors cost little."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from cellgauge.session import cut, shared_folder

__all__ = ["cut", "shared_folder", "store"]


def store(data: DataFrame) -> DataFrame:
    """Like ``cut``, but kept as compressed columns, which takes less room for long arrays."""
    folder = f"{shared_folder(data.sparkSession)}/stored-{uuid4().hex}"
    data.write.option("compression", "zstd").parquet(folder)
    return data.sparkSession.read.schema(data.schema).parquet(folder)
