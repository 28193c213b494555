"""Readers for raw tables, CSV extracts and raw landing lines."""
