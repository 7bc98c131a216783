"""Composite jobs: the whole build, publishing, exports and per-query entry points."""
