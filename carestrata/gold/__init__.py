"""Gold dimension and fact tables. Business logic is centralized here, so reports only need to aggregate."""
