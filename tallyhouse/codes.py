"""Code values used in the bank's extracts. All comparisons are exact and case-sensitive."""

# Transaction types, and the one known misspelling that cleaning corrects.
CREDIT = "PRIJEM"
DEBIT = "DEBIT"
TYPE_CORRECTIONS = {"PRJIEM": "PRIJEM"}

# Payment methods, in the ``operation`` column.
CASH = "CASH"
CARD = "CARD"
TRANSFER = "TRANSFER"
STANDING_ORDER = "ORDER"

# The ``bank`` value for counterparties whose account is held at this bank.
OWN_BANK = "OWN"

# Payment purposes, in the ``k_symbol`` column.
SPENDING_PURPOSES = (
    "RENT",
    "UTILITY",
    "INSURANCE",
    "MEDIA",
    "GOODS",
    "TRAVEL",
    "LOAN",
    "FEE",
)
INCOME_PURPOSES = ("SALARY", "PENSION")
BANK_INITIATED_PURPOSES = ("FEE", "INTEREST")
LOAN_REPAYMENT = "LOAN"

# Loan statuses: A = repaid, B = closed unpaid, C = active, D = active and in arrears.
LOAN_REPAID = "A"
GOOD_LOAN_STATUSES = ("A", "C")
BAD_LOAN_STATUSES = ("B", "D")

# The account holder's disposition type, and the payment card types.
OWNER = "OWNER"
CARD_TYPES = ("BASIC", "YOUTH", "PREMIUM")

# CDC operations in the booking feed and account updates. Any other operation replaces the record.
CDC_INSERT = "I"
CDC_DELETE = "D"
