"""Readers and writers for input tables, delimited files, storage layers and relational databases."""
