"""Shared column expressions and rule tables."""
