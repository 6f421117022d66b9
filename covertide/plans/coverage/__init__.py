"""Company insurance coverage: covered periods, carriers and claims during coverage gaps."""
