"""Readers and writers for tables, vector files and saved models."""
