"""Readers for input tables and CSV folders, and writers for job outputs."""
