"""Readers and writers: the given tables, landed API responses, the country
box file, the tile list, dated snapshots and the versioned zone cache."""
