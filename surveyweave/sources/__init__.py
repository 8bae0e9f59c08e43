"""Readers and writers for raw survey sections and derived tables."""
