"""Structured Streaming jobs: results, pages and odds kept current as files arrive."""
