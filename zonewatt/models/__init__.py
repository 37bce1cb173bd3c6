"""Forecast models trained with Spark. Training data stays on the executors; only parameters return to the driver."""
