"""Reusable DataFrame operators: scope filters, tender aggregates,
advances and distributed positions."""
