"""Reports on errors, broken pages, outages and traffic anomalies."""
