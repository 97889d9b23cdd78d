"""End-to-end pipelines that orchestrate the other packages."""
