"""Reusable DataFrame operators: ordering and numbering, lineage cuts, conflict rounds."""
