"""Reusable, domain-agnostic DataFrame operators that tolerate hot keys."""
