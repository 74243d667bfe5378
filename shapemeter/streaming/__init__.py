"""Structured Streaming jobs over the shape record feed."""
