"""Audit reports: assets, dataflows, access, email domains, hosts and runs."""
