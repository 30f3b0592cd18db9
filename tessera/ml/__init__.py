"""Spark ML steps: label index, features, split, forest and logistic models, evaluation."""
