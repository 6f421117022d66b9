"""Storage for intermediate results, outputs and job state in folders shared by all executors."""
