"""Reports, loads and data-quality jobs for employer health-benefit data, on Apache Spark."""

__version__ = "0.1.0"
