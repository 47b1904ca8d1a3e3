"""Reusable DataFrame operators: de-duplication, ranking, sequences, rollups."""
