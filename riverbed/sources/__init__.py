"""Readers, file formats, catalog registration and sinks."""
