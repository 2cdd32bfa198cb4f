"""Structured Streaming jobs over the dataflow run feed."""
