"""Readers for the input tables, edge-list text and file bytes."""
