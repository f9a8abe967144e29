"""Structured Streaming jobs: running monthly revenue, fact appends, change-feed upserts."""
