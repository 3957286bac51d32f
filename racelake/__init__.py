"""Race-results analytics on Spark: ingest result feeds, clean them into typed rows, build a
star schema and profile data quality, all as DataFrame operators."""
