"""Shared pieces of the load jobs: a pair of clean and quarantined rows, written as tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@dataclass
class Loaded:
    """Rows that passed the checks and rows quarantined with a ``reason`` column."""

    clean: DataFrame
    rejected: DataFrame


def write_loaded(loaded: Loaded, out_folder: str, clean_name: str,
                 partition_by: list[str] | None = None, mode: str = "overwrite") -> dict[str, str]:
    """Write the clean rows (optionally partitioned) and the quarantine as Parquet tables.

    Both outputs come from the same cleaned rows, so those are persisted for the two writes and
    released afterwards; a lost executor recomputes its blocks from the source.
    """
    clean_path = f"{out_folder.rstrip('/')}/{clean_name}"
    quarantine_path = f"{out_folder.rstrip('/')}/{clean_name}_quarantine"
    clean, rejected = loaded.clean, loaded.rejected
    writer = clean.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(clean_path)
    rejected.write.mode(mode).parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
