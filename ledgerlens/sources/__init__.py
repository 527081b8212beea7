"""Readers of the raw exports and writers of the stage tables."""
