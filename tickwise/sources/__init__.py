"""Readers for the message stream and the landed tables."""
