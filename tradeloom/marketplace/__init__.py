"""Marketplace pipeline (BRL): source validation, star schema, data marts and analytics."""
