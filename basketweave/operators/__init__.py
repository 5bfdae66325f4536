"""Reusable DataFrame transformations, independent of any specific table or path."""
