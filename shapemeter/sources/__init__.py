"""Readers for shape tables and delivered JSON Lines."""
