"""Models that train on all eligible rows across the cluster and then score every row.

Supervised models use IDs divisible by five as the holdout set. These rows are flagged ``held_out``
and scored like the rest, so accuracy can be measured directly from the output.
"""
