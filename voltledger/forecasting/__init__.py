"""Seasonal forecasts. Spark builds and distributes the series; tasks fit them in Arrow batches."""
