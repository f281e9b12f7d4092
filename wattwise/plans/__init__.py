"""Composed jobs: stored model layers and one entry point per report."""
