"""Retail models composed from the general operators: silver, history, gold,
checks, release and reports."""
