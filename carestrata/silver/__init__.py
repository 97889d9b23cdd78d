"""Silver layer: explode bundle files into one row per record and flatten the records into typed tables."""
