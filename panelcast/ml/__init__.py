"""Training, evaluation, tuning and persistence of forecasting models."""
