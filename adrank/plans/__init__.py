"""End-to-end jobs: the daily run, backfills, publication and migration."""
