"""Generic DataFrame operators that take column names and contain no curriculum-specific logic."""
