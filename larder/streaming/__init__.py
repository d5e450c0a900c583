"""Structured Streaming jobs that keep tables up to date as foods, files and scores arrive."""
