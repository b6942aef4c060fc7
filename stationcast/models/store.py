"""Model persistence: read existing models from a table, and store new ones of any kind in folders with their scalers."""

import pickle
import uuid
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.base import Forecaster, OptimizerState
from stationcast.models.kinds import (
    MODEL_FIELDS,
    from_record,
    require_loadable,
    to_record,
)
from stationcast.operators import Scaler
from stationcast.operators.scaling import STATISTICS
from stationcast.session import create_small_df
from stationcast.sources.tables import read_table
from stationcast.storage import LARGE_ROW_OPTIONS, Folder

MODEL_BATCH_BYTES = 32 << 20

_SAVED_FIELDS = (
    f"model_name string, network string, {MODEL_FIELDS}, scaler_table string, files string, "
    "optimizer struct<epochs_done int, settings string, learned binary>"
)


def load_saved_model(spark: SparkSession, source: str, name: str) -> Forecaster:
    """Load a model by name from the ``saved_models`` table."""
    row = (
        read_table(spark, source, "saved_models")
        .filter(F.col("model_name") == name)
        .first()
    )
    if row is None:
        raise LookupError(f"there is no saved model named {name!r}")
    return from_record(row.asDict())


def model_batches(
    models: DataFrame, batch_bytes: int = MODEL_BATCH_BYTES
) -> Iterator[dict[str, Forecaster]]:
    """Yield all models in a table, keyed by name, in batches small enough to send to every executor."""
    batch, total_bytes = {}, 0
    for row in models.toLocalIterator():
        model_bytes = 8 * sum(map(len, row.weights))
        if batch and total_bytes + model_bytes > batch_bytes:
            yield batch
            batch, total_bytes = {}, 0
        batch[row.model_name], total_bytes = (
            from_record(row.asDict()),
            total_bytes + model_bytes,
        )
    if batch:
        yield batch


def save_forecaster(
    folder: Folder,
    name: str,
    network: str,
    model: Forecaster,
    scaler: Scaler | None,
    optimizer: OptimizerState | None = None,
) -> None:
    """Save a model with everything needed to forecast from an unscaled series and, optionally, to resume training.

    The ``model`` table is written last and references its own scaler copy and files, so an interrupted
    save can never pair a model with another model's artifacts. The scaler path is a hash of the model
    record, so saving the same record again does not duplicate it. Files go to a new folder on every save.
    """
    record = {"model_name": name, "network": network, **to_record(model)}
    require_loadable(model, record["kind"])
    if hasattr(model, "save_files"):
        record["files"] = f"model_files/{uuid.uuid4().hex}"
        model.save_files(folder / record["files"])
        (folder / record["files"]).mark_finished()
    if scaler is not None:
        record["scaler_table"] = (
            f"model_scaler/{sha256(pickle.dumps(record)).hexdigest()[:24]}"
        )
        (folder / record["scaler_table"]).write(scaler.table())
    record["optimizer"] = optimizer and optimizer.to_record()
    (folder / "model").write(create_small_df(folder.spark, [record], _SAVED_FIELDS))


def is_saved(folder: Folder) -> bool:
    return (folder / "model").is_finished()


def saved_record(spark: SparkSession, path: str) -> dict:
    """Read the record of the model saved at ``path``, including its name, network, kind and window spec."""
    folder = Folder(spark, path)
    if not is_saved(folder):
        raise FileNotFoundError(f"{path} holds no completely saved forecaster")
    record = (
        spark.read.schema(_SAVED_FIELDS)
        .parquet((folder / "model").path)
        .first()
        .asDict(recursive=True)
    )
    if record["files"] and not (folder / record["files"]).is_finished():
        raise FileNotFoundError(f"{path} has lost the files of its forecaster")
    return record | {"files": record["files"] and folder / record["files"]}


def load_forecaster(spark: SparkSession, path: str) -> tuple[Forecaster, Scaler | None]:
    """Load the model and scaler written by :func:`save_forecaster`. The model can be of any registered kind."""
    folder = Folder(spark, path)
    record = saved_record(spark, path)
    model = from_record(record)
    if record["scaler_table"] is None:
        return model, None
    if not (folder / record["scaler_table"]).is_finished():
        raise FileNotFoundError(f"{path} holds no completely saved scaler")
    scaler_df = (folder / record["scaler_table"]).read()
    return model, Scaler.from_table(
        scaler_df,
        model.spec.columns,
        scaler_df.columns[: scaler_df.columns.index("feature")],
    )


def load_optimizer(spark: SparkSession, path: str) -> OptimizerState:
    """Load the optimizer state saved with the model at ``path``."""
    if (record := saved_record(spark, path)["optimizer"]) is None:
        raise ValueError(f"the model in {path} was saved without an optimizer's state")
    return OptimizerState.from_record(record)


def save_station_models(folder: Folder, models: DataFrame, scaler: Scaler) -> DataFrame:
    """Write ``station_models``, with each station's scaler statistics in ``scales``, and return the written table."""
    scales = F.sort_array(F.collect_list(F.struct("feature", *STATISTICS))).alias(
        "scales"
    )
    models_with_scales = models.join(
        scaler.table().groupBy("station").agg(scales), "station", "left"
    )
    return (folder / "station_models").write(models_with_scales, **LARGE_ROW_OPTIONS)


def load_station_models(spark: SparkSession, path: str) -> tuple[DataFrame, Scaler]:
    """Load the trained models and scaler written by :func:`save_station_models`, without collecting the models."""
    table = Folder(spark, path) / "station_models"
    if not table.is_finished():
        raise FileNotFoundError(f"{path} holds no completely saved station models")
    scales = table.read().selectExpr("station", "inline(scales)")
    features = sorted(scales.agg(F.collect_set("feature")).first()[0])
    return table.read().filter("kind IS NOT NULL").drop("scales"), Scaler.from_table(
        scales, features
    )
