"""Graph analytics on transfers between the bank's own accounts."""
