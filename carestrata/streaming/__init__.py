"""Incremental jobs that process only new data and can be stopped and restarted at any point."""
