"""Read the Parquet tables in a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.networks import EXPORT_MEASURES
from stationcast.storage import Folder

LINEAR_MODEL_FIELDS = (
    "features array<string>, targets array<string>, history_rows int, horizon int, "
    "bias array<double>, weights array<array<double>>"
)
SCHEMAS = {
    "station_export": "line_id long, station string, time_text string, "
    + ", ".join(f"{measure} string" for measure in EXPORT_MEASURES),
    "station_readings": "time_text string, station string, param string, unit string, reading double",
    "delivered_files": "file_id long, file_name string, layout string, received_at timestamp_ntz, file_text string",
    "saved_models": f"model_name string, network string, {LINEAR_MODEL_FIELDS}",
    "station_models": f"model_id long, station string, saved_at timestamp_ntz, {LINEAR_MODEL_FIELDS}",
    "saved_networks": "network_id long, model_name string, features array<string>, targets array<string>, "
    "history_rows int, horizon int, model_file binary",
    "training_runs": "run_id long, station string, target_set string, history_rows int, horizon int, units int, "
    "started_at timestamp_ntz",
    "epoch_losses": "run_id long, epoch_no int, loss double, val_loss double, logged_at timestamp_ntz",
}


def find_table(spark: SparkSession, source: str, name: str) -> str | None:
    """Resolve a table's path from a direct ``*.parquet`` path or a folder containing ``<name>.parquet``."""
    folder = Folder(spark, source)
    if folder.path.endswith(".parquet"):
        return folder.path
    table_folder = folder / f"{name}.parquet"
    return table_folder.path if table_folder.exists() else None


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    path = find_table(spark, source, name)
    if path is None:
        raise FileNotFoundError(f"{source} holds no table {name}.parquet")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if not path.endswith(f"/{name}.parquet"):
        # The path may point to a different table, and an explicit schema would silently read missing columns as null.
        actual_cols = spark.read.parquet(path).columns
        if missing_cols := [col for col in df.columns if col not in actual_cols]:
            raise ValueError(f"{path} is not a {name} table: it lacks {missing_cols}")
    return df


def repartition_for_parallelism(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition ``df`` if scanning it would leave most cores idle; otherwise return it unchanged.

    The split count alone is misleading: Parquet splits only at row group boundaries, so most splits of a small file
    are empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        df.rdd.getNumPartitions() <= cores and len(df.inputFiles()) <= cores // 4
    )
    return df.repartition(cores, partition_col) if needs_repartition else df
