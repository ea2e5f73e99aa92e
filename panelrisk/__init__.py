"""panelrisk: rare-event prediction from per-entity daily measurements, on Spark.

Operators reshape 7-day training windows into a daily panel and back,
scale each athlete against its healthy days, draw exact balanced samples
and splits, fit calibrated tree ensembles and surrogate regressors with
Spark MLlib, and turn scores, training logs and report files into metrics
and leaderboards.
"""

__version__ = "0.1.0"
