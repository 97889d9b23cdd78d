"""Dashboard measures, page queries and star schema export."""
