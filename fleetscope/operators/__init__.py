"""Relational building blocks composed by the reports and plans."""
