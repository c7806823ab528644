"""Warehouse databases and tables: catalog helpers, typed loads and audits."""
