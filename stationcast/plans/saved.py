"""Load a saved model together with its preprocessing plan."""

from pyspark.sql import SparkSession

from stationcast import models
from stationcast.operators import Scaler
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan
from stationcast.storage import Folder, output_folder

Plan = ExportPlan | ReadingsPlan


def load_model_for_plan(
    spark: SparkSession, model_dir: str, plan_cls: type[Plan]
) -> tuple[models.Forecaster, Scaler]:
    """Load the model and scaler that a forecast job saved in ``model_dir``.

    Raises if the folder is missing or incomplete, or if the model has no scaler or needs features the plan lacks.
    """
    model, scaler = models.load_forecaster(spark, model_dir)
    if missing_cols := [
        col for col in model.spec.columns if col not in plan_cls.model_features
    ]:
        raise ValueError(
            f"the model in {model_dir} needs {missing_cols}, which these data do not have"
        )
    if scaler is None:
        raise ValueError(f"the model in {model_dir} was made for unscaled data")
    return model, scaler


def fine_tune_output_folder(
    spark: SparkSession, output: str | None, model_dir: str | None
) -> Folder:
    """Return a fine-tuning job's output folder, which must differ from ``model_dir`` to preserve the original model."""
    folder = output_folder(spark, output)
    if model_dir is not None and Folder(spark, model_dir).is_same(folder):
        raise ValueError("the further-trained model needs a folder of its own")
    return folder


def resolve_model(
    spark: SparkSession,
    source: str,
    model_name: str,
    model_dir: str | None,
    plan_cls: type[Plan] = ExportPlan,
) -> tuple[models.Forecaster, Plan]:
    """Return a model and its plan, from ``model_dir`` (saved scaler) if set, else ``saved_models`` (new scaler)."""
    if model_dir is None:
        return models.load_saved_model(spark, source, model_name), plan_cls(
            spark, source
        )
    model, scaler = load_model_for_plan(spark, model_dir, plan_cls)
    return model, plan_cls(spark, source, scaler=scaler)
