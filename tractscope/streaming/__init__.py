"""Structured Streaming jobs over the raw 10-minute outage feed and daily extract landings."""
