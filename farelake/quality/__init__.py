"""Declarative data quality checks, and audits of the rows each layer drops, repairs or accepts."""
