"""Whole jobs and the table-folder entry points of every query."""
