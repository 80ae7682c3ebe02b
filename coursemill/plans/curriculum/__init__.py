"""Curriculum analytics: prerequisites, editors, assessment and plan similarity."""
