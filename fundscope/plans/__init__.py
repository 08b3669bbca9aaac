"""Warehouse models: three staging views over the raw tables, and five marts built from them."""
