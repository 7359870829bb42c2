"""Readers and writers for input tables, output tables, whole files and relational databases."""
