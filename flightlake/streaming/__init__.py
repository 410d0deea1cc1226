"""Structured Streaming jobs over deliveries of arrival statistics."""
