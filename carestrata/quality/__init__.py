"""Data quality: row-level rules, quarantine, the publication gate and diagnostic audits."""
