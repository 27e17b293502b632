"""Readers and writers. Locations are paths or URIs on any file system that Spark can access."""
