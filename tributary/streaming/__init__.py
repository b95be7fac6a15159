"""Runners and sinks for Structured Streaming queries."""
