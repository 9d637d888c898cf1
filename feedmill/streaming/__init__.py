"""Structured Streaming side: the load from the topic into the target table."""
