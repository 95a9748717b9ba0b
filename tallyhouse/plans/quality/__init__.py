"""Data-quality reports: constraint violations, reconciliations and misspelt codes."""
