"""Incrementally maintained tables and the jobs that repair them."""
