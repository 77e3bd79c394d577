"""Structured Streaming jobs: the consumer, staging loads and live tables."""
