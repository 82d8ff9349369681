"""Reusable, domain-independent DataFrame patterns: salting, row numbering, connected components."""
