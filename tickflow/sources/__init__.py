"""Readers and writers for feed files and the stored event tables."""
