"""Readers for landed pages, raw objects, CSV folders and tables."""
