"""Batch jobs: each reads its inputs, applies the operators, writes its results and reports."""
