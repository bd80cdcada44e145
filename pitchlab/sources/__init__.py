"""Readers and writers for input tables, raw files and stores."""
