"""Traffic reports by time, content and audience."""
