"""Batch jobs that compose operators into pipelines over input files and the store."""
