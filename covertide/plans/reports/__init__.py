"""Recurring reports on coverage gaps, cost spikes and the roster, run individually or together."""
