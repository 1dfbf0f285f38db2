"""Readers for the landed tables and writers for the tables the jobs produce."""
