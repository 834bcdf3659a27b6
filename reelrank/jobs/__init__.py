"""Batch jobs: each reads its inputs, runs the operators and writes its outputs."""
