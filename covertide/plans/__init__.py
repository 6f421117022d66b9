"""Batch jobs, organized by domain.

Each module defines DataFrame transformations, followed by queries: functions that take
`(spark, data_dir)` and apply the transformations to the tables in that directory. Queries that also
write files accept an `output` directory, which defaults to scratch space.
"""
