"""Readers for landed and warehouse data."""
