"""Reconciliation of observed and contracted headcounts."""
