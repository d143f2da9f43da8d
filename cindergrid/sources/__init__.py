"""Readers and writers for the tables and raw file formats."""
