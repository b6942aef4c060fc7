"""Operator pipelines shared across jobs, from raw input rows to a trained forecaster."""
