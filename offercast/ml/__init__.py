"""Preprocessing, tree models and hyperparameter tuning with Spark SQL and MLlib."""
