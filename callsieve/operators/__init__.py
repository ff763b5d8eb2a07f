"""DataFrame transformations. None reads or writes a user-specified table.

All are designed for skewed data, where one caller, one second or one set of duplicates may account
for a large share of the rows: hot keys are aggregated before the shuffle or spread across many tasks.
"""
