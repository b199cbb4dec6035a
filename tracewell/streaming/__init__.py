"""Structured Streaming intake of form posts."""
