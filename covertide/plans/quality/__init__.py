"""Data quality reports on the raw sources and the effects of cleaning."""
