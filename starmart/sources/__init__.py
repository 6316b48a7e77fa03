"""Readers for the landed tables, the text landing job and the table store."""
