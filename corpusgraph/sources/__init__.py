"""Readers of raw inputs and writers of job outputs."""
