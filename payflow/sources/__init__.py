"""Readers for the raw landing tables and writers for the clean layer and reports."""
