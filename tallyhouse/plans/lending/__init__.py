"""Loan portfolio reports: geographic distribution, performance and repayment."""
