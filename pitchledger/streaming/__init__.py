"""Structured Streaming queries that keep stored tables current as files arrive."""
