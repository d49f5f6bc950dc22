"""Validation of report files while they land."""
