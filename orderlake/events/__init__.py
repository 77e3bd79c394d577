"""Order events: type definitions, encoding from feeds, and decoding."""
