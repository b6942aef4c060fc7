"""Jobs that analyse the logs of previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from stationcast import operators as op
from stationcast.sources.tables import read_table


def _read_runs_and_epochs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "training_runs"), op.standing_epochs(
        read_table(spark, source, "epoch_losses")
    )


def final_epoch_losses(spark: SparkSession, source: str) -> DataFrame:
    """Return each logged run's losses at its final epoch, which is not necessarily its best."""
    final_epochs = op.final_epoch(*_read_runs_and_epochs(spark, source))
    return final_epochs.select("run_id", "epochs", "final_epoch", "loss", "val_loss")


def compare_logged_settings(spark: SparkSession, source: str) -> DataFrame:
    """Compare the final losses of logged runs by targets, history, horizon and layer width."""
    return op.compare_settings(op.final_epoch(*_read_runs_and_epochs(spark, source)))


def overfitting_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find the logged runs that trained past their best validation loss, and the best stopping epoch for each."""
    runs, epochs = _read_runs_and_epochs(spark, source)
    return runs.select("run_id", "station").join(op.find_overfitting(epochs), "run_id")
