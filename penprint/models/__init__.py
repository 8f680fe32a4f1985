"""Classifiers built on Spark ML, with cross-validation and hyperparameter search."""
