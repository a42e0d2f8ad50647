"""Reusable DataFrame operators: joins, multiset changes, mutation, caps, prefixes."""
