"""Readers for tables, CSV exports, text files and topics."""
