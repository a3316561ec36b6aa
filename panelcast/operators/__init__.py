"""DataFrame-to-DataFrame operators: panels, merges, time series features and data validation."""
