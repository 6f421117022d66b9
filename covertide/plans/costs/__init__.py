"""Claim cost over time: daily and rolling totals, spikes and benchmarks."""
