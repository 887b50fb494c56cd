"""Run-to-failure telemetry analytics on Spark: layered tables, remaining-life labels,
rolling features, leak-free splits, imbalance handling, tandem classifiers, threshold
tuning, evaluation and a model registry kept in tables."""

__version__ = "0.1.0"
