"""Structured Streaming over the landing zone: ingest landed responses into
dated snapshots, keep running counters, watch for late landings and refresh
the cache and daily matrix for every touched snapshot date."""
