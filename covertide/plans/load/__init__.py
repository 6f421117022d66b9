"""The incremental load: clean, resolve, enrich and validate new rows, then commit them."""
