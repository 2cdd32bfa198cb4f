"""Entry points that run many reports over one snapshot."""
