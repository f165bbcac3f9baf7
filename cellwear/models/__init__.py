"""Remaining useful life (RUL) models: boosted trees and a dilated causal convolutional network.

Both implement ``predict(df)``, which adds ``predicted_rul`` to feature rows, and ``save(spark, path)``.
"""
