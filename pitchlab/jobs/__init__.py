"""Batch jobs: each reads its inputs, runs the operators and writes to a given location."""
