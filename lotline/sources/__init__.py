"""Readers for the raw roll files and the request tables."""
