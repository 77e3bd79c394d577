"""Incremental loads from staging into the star schema."""
