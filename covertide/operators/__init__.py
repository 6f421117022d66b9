"""Generic DataFrame operators, independent of the benefits data model.

All are designed for skewed input, where a single key may account for a large share of the rows.
"""
