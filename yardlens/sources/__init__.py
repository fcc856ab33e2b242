"""Declared schemas, table readers, and file/JDBC sources and sinks."""
