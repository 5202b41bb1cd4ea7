"""Readers and writers for raw extracts, landing files, SQL databases and data lake layers."""
