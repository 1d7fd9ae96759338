"""Readers of landed feeds and writers of stored tables."""
