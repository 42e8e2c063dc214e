"""Boosted tree training using iterative Spark aggregations, with cross-validated hyperparameter tuning."""
