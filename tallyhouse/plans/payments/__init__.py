"""Payment reports: recurring payments, settlement and transaction monitoring."""
