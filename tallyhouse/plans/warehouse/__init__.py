"""Warehouse tables for transactions and accounts, and their incremental updates."""
