"""Train, save, score and evaluate forecasters on windowed data from many stations."""

from stationcast.models.analogues import analogue_trainer
from stationcast.models.base import Forecaster, JvmForecaster, Learner, OptimizerState
from stationcast.models.dataset import Dataset, Windows
from stationcast.models.external import OnnxForecaster
from stationcast.models.importance import feature_importance
from stationcast.models.kinds import register_kind
from stationcast.models.linear import GradientLearner, LinearForecaster
from stationcast.models.regression import LeastAbsoluteLearner, fit_least_squares
from stationcast.models.scoring import (
    backtest,
    backtest_side_by_side,
    backtest_together,
    issue_forecasts,
    predict_windows,
)
from stationcast.models.stations import backtest_per_series, fit_per_series
from stationcast.models.store import (
    is_saved,
    load_forecaster,
    load_optimizer,
    load_saved_model,
    load_station_models,
    model_batches,
    save_forecaster,
    save_station_models,
    saved_record,
)
from stationcast.models.trainers import Trainer, train_per_series
from stationcast.models.training import (
    Fitted,
    fit_forecaster,
    fit_forecasters,
    loss_history,
)

__all__ = [
    "Dataset",
    "Fitted",
    "Forecaster",
    "GradientLearner",
    "JvmForecaster",
    "Learner",
    "LeastAbsoluteLearner",
    "LinearForecaster",
    "OnnxForecaster",
    "OptimizerState",
    "Trainer",
    "Windows",
    "analogue_trainer",
    "backtest",
    "backtest_per_series",
    "backtest_side_by_side",
    "backtest_together",
    "feature_importance",
    "fit_forecaster",
    "fit_forecasters",
    "fit_least_squares",
    "fit_per_series",
    "is_saved",
    "issue_forecasts",
    "load_forecaster",
    "load_optimizer",
    "load_saved_model",
    "load_station_models",
    "loss_history",
    "model_batches",
    "predict_windows",
    "register_kind",
    "save_forecaster",
    "save_station_models",
    "saved_record",
    "train_per_series",
]
