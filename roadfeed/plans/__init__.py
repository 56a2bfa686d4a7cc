"""End-to-end jobs: staging, the fact table, reports, quality checks, tiling,
response audits, the zone cache and the daily run."""
