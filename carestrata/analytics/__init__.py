"""Cross-table analytics: patient histories, costs and the record link graph."""
