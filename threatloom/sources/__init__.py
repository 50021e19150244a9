"""Readers for raw logs, and readers and writers for the tables that the jobs maintain."""
