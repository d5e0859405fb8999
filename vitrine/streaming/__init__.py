"""Structured Streaming jobs over the marketplace tables read as file streams."""
