"""Estimates, samples and fitted models over claims and plans."""
