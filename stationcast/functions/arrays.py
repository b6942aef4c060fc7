"""Column functions for forecast arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshape_forecast(col: str, horizon: int, n_targets: int) -> Column:
    """Reshape a flat, step-major array of ``horizon * n_targets`` values into one inner array per step."""
    step_slices = (
        f"slice(`{col}`, {step * n_targets + 1}, {n_targets})"
        for step in range(horizon)
    )
    return F.expr(f"array({', '.join(step_slices)})")


def has_prediction(col: str) -> Column:
    """Return whether a reshaped forecast has any nonzero value; an untrained model outputs all zeros."""
    return F.expr(f"exists(flatten(`{col}`), value -> value != 0)")
