"""Score batch tables and logged requests with a saved forecaster."""
