"""Graph algorithms over a DataFrame of edges with the columns ``src`` and ``dst``.

Each iteration runs a few joins and aggregations and checkpoints the result to shared storage, so
lineage stays short and losing an executor costs at most one iteration. Only counts are collected to
the driver.
"""
