"""Reports on accounts over time: balances, spending and activity.

Transactions are aggregated to one row per account and day, or month, before any window is applied.
Window partition size is therefore bounded by the date range, regardless of transaction volume.
"""
