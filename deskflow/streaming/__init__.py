"""Structured Streaming jobs: closed-hour premiums, first mempool sightings,
an exactly-once copy of the opportunity feed, lead upserts, and the lookback
refresh that keeps the hourly premium table right despite late quotes."""
