"""Models learned from the logs: predictions, segments, templates and anomaly scores."""
