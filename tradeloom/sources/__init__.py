"""Utilities for reading tables and files and publishing job output."""
