"""Models trained on the feeds: forecasting, early warning, clustering and anomaly detection."""
