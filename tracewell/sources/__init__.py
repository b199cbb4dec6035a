"""Readers for the input tables, the sheet grid and the roster."""
