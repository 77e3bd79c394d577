"""Star schema table definitions, loads from staging, and the refresh that publishes them."""
