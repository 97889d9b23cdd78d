"""Copy source files to the landing directory in batches and detect changes to landed files."""
