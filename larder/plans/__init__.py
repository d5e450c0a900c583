"""Batch jobs: each reads its inputs, chains operators and writes tables and reports to a folder."""
