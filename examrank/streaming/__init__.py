"""Keeping results current as answer sheets arrive."""
