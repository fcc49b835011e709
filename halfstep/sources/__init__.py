"""Readers for the message logs and the saved-state tables."""
