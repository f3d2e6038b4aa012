"""Readers for file extracts, and bronze tables."""
