"""Readers for graph files and tables, and storage for results."""
