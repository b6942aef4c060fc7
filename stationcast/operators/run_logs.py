"""Analysis of per-epoch training logs."""

from pyspark.sql import DataFrame

from stationcast.functions.sql import to_columns

SETTINGS = ("target_set", "history_rows", "horizon", "units")


def standing_epochs(log_df: DataFrame) -> DataFrame:
    """Return the latest logged losses for each run and epoch; NaN and infinite losses become null."""
    latest_losses = (
        f"max_by(IF(abs({loss}) < DOUBLE('inf'), {loss}, NULL), logged_at) AS {loss}"
        for loss in ("loss", "val_loss")
    )
    return log_df.groupBy("run_id", "epoch_no").agg(*to_columns(*latest_losses))


def final_epoch(runs_df: DataFrame, epochs_df: DataFrame) -> DataFrame:
    """Return each run with its ``epochs`` count and the losses of its final (not best) epoch."""
    final_epochs_df = epochs_df.groupBy("run_id").agg(
        *to_columns(
            "count(*) AS epochs",
            "max(epoch_no) AS final_epoch",
            "max_by(loss, epoch_no) AS loss",
            "max_by(val_loss, epoch_no) AS val_loss",
        )
    )
    return runs_df.join(final_epochs_df, "run_id", "left").fillna({"epochs": 0})


def compare_settings(final_epochs_df: DataFrame) -> DataFrame:
    """Compute mean and best final losses per hyperparameter combination, over runs that have both losses."""
    scored_filter = "FILTER (WHERE loss IS NOT NULL AND val_loss IS NOT NULL)"
    return final_epochs_df.groupBy(*SETTINGS).agg(
        *to_columns(
            "count(*) AS runs",
            "count(DISTINCT station) AS stations",
            f"count(*) {scored_filter} AS scored_runs",
            f"avg(loss) {scored_filter} AS mean_loss",
            f"avg(val_loss) {scored_filter} AS mean_val_loss",
            f"min(val_loss) {scored_filter} AS best_val_loss",
        )
    )


def find_overfitting(epochs_df: DataFrame) -> DataFrame:
    """Return runs that ended with a higher validation loss but a lower training loss than at their best epoch."""
    return (
        epochs_df.filter("loss IS NOT NULL AND val_loss IS NOT NULL")
        .groupBy("run_id")
        .agg(
            *to_columns(
                "min(struct(val_loss, epoch_no, loss)) AS best",
                "max(struct(epoch_no, val_loss, loss)) AS final",
            )
        )
        .filter("final.val_loss > best.val_loss AND final.loss < best.loss")
        .selectExpr(
            "run_id",
            "best.epoch_no AS best_epoch",
            "final.epoch_no AS last_epoch",
            "best.val_loss AS best_val_loss",
            "final.val_loss AS last_val_loss",
        )
    )
