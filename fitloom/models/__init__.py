"""Classifiers and regressors. Rows stay on the executors; only aggregates and model parameters are transferred."""
