"""Machine learning models trained on the logs."""
