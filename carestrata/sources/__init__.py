"""Data sources and sinks: feed tables, raw file folders and versioned table stores."""
