"""Warehouse jobs built from the sources, functions and operators."""
