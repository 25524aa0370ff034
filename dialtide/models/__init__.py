"""Prediction and clustering models trained on the source tables with Spark MLlib."""
