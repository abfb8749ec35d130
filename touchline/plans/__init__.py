"""Multi-step jobs: loads, the daily refresh, backfills and publishing."""
