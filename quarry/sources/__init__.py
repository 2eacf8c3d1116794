"""Typed readers, payload parsers and sinks."""
