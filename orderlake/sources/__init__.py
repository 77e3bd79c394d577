"""I/O for the event bus, CSV files, lake directories, published tables and the catalog."""
