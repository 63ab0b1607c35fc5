"""Readers for databases, delimited text, archives, workbooks, sheet grids and file listings."""
