"""Panel (sector x month) assembly, lag features, forecasting and scoring on Spark."""

__version__ = "0.1.0"
