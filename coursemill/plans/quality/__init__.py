"""Data quality: profiles, audits and reports."""
