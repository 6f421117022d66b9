"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes one or more streams and a `BatchStore`, and returns the started query. By default it
processes the available data and stops, resuming from its checkpoint on restart. No job sets an
event-time watermark, because claims and plans must be processed however late they arrive. All
state is kept in the stored tables rather than in Spark's state store.
"""
