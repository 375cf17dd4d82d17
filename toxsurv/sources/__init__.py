"""Readers for the extracts and writers for staged and result tables."""
