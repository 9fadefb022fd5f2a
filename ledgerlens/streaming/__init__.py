"""Incrementally maintained reports over tables that arrive as streams."""
