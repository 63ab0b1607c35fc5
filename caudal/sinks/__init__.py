"""Table, file and workbook sinks."""
