"""Structured Streaming jobs that land and apply the CSV sale feed as files arrive."""
