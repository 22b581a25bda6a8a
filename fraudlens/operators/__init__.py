"""Reusable DataFrame operators behind the analyses (shares, flags, ordering, ranks, labels, lookups)."""
