"""Ingestion (feeds to bus, bus to lake, files to staging) and lake maintenance."""
