"""Statistical models and anomaly detection for explaining and forecasting workforce metrics."""
