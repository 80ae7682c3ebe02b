"""Table import and export jobs for CSV, JSON and databases."""
