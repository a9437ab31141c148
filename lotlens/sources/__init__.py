"""Readers and writers for declared tables, directory trees, CSV files and job outputs."""
