"""Replay stored tables as streams so that a streaming job can catch up on unprocessed files."""

import json
import math
from collections.abc import Collection
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.columns import sum_of_hashes
from stationcast.sources.tables import find_table, read_table
from stationcast.storage import Folder


def _filter_by_files(df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Filter to rows from the given files. Spark prunes the other files without opening them."""
    return df.filter(F.col("_metadata.file_path").isin(*paths))


def _land_new_files(
    df: DataFrame, root: Folder, landing: Folder, num_files: int
) -> int:
    """Copy new source files to ``landing`` as about ``num_files`` files, and return the total number of loads.

    A file is identified by its path relative to the table's ``root`` and a checksum of its rows, which is recomputed
    only if its size or modification time changes. A load is committed once its file list is in the ledger. Until then
    nothing reads it, and a rerun overwrites it.
    """
    ledger, depth = landing / "ledger", root.depth()
    loads = [json.loads(ledger.get(name)) for name in ledger.names()]
    ingested = {name: entry for load in loads for name, entry in load.items()}
    # Collects one row per file, comparable to the file listing Spark holds for any scan.
    file_stat_sql = "concat(_metadata.file_size, ' ', unix_micros(_metadata.file_modification_time))"
    file_stats = dict(
        df.selectExpr("_metadata.file_path", file_stat_sql).distinct().collect()
    )
    rel_paths = {
        path: "/".join(urlsplit(path).path.split("/")[depth + 1 :])
        for path in file_stats
    }
    candidate_paths = [
        path
        for path in file_stats
        if ingested.get(rel_paths[path], {}).get("stamp") != file_stats[path]
    ]
    candidate_df = _filter_by_files(df, candidate_paths) if loads else df
    checksums = (
        candidate_df.groupBy("_metadata.file_path")
        .agg(F.count("*"), F.expr(sum_of_hashes(df.columns)))
        .collect()
    )
    entries = {
        path: {"stamp": file_stats[path], "rows": row_count, "hash": str(checksum)}
        for path, row_count, checksum in checksums
    }
    if modified := [
        path
        for path, entry in entries.items()
        if ingested.get(rel_paths[path], entry)["hash"] != entry["hash"]
    ]:
        raise ValueError(
            f"{modified[0]} changed after it was taken up; new rows must come in new files"
        )
    new_files = {
        path: entry
        for path, entry in entries.items()
        if rel_paths[path] not in ingested
    }
    if loads and not new_files:
        return len(loads)
    rows_per_file = math.ceil(
        sum(entry["rows"] for entry in new_files.values()) / num_files
    )
    new_df = _filter_by_files(df, new_files) if loads else df
    (landing / f"rows/{len(loads)}").write(new_df, maxRecordsPerFile=str(rows_per_file))
    ledger.put(
        f"{len(loads)}.json",
        json.dumps(
            {rel_paths[path]: entry for path, entry in new_files.items()}
        ).encode(),
    )
    return len(loads) + 1


def replay_table(
    spark: SparkSession, source: str, name: str, landing: Folder, num_batches: int = 3
) -> DataFrame:
    """Stream a table's new files in about ``num_batches`` micro-batches, regardless of file count or size.

    Each source file is copied to ``landing`` exactly once, so later calls add only newly arrived files,
    even if the table is accessed through a different path. A file whose contents changed raises ``ValueError``.
    """
    df = read_table(spark, source, name)
    root = Folder(spark, find_table(spark, source, name))
    num_loads = _land_new_files(
        df, root, landing, num_batches * spark.sparkContext.defaultParallelism
    )
    files_per_batch = math.ceil(
        len((landing / f"rows/{num_loads - 1}").names()) / num_batches
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet((landing / "rows/*").path)
