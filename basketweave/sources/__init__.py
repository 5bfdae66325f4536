"""Readers for input tables and text files, and writers for results and intermediate tables."""
