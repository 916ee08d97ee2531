"""Readers that parse landed documents into validated, typed rows."""
