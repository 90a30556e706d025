"""Readers for stored tables, the landing folder and report workbooks."""
