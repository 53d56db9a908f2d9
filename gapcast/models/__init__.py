"""Training, tuning, prediction and explainability for boosted tree models on Spark."""
