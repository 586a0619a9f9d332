"""Readers, writers and explicit schemas. All paths are passed as arguments and may be on any Hadoop file system."""
