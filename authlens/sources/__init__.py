"""Readers for the login tables and raw inputs (CSV lines, JSON pages, topic messages)."""
