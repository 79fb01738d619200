"""Structured Streaming jobs: survey deliveries and payloads as they land."""
