"""Structured Streaming jobs over landed flow responses and price exports."""
