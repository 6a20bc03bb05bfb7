"""Readers of raw tables and files, and writers of result files."""
