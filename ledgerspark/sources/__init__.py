"""Readers for the stored tables and for landing folders of statement files."""
