"""Common single-operation lookup queries."""
