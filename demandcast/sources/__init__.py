"""Readers and writers for input datasets, stored tables, text files and relational databases."""
