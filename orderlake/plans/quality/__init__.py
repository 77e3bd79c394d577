"""Data quality audits of the bus and staging: duplicates, gaps, inconsistencies and drift."""
