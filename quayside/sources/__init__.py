"""Readers of landed lines: text files (batch and stream) and tables."""
