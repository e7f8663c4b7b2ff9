"""Structured Streaming pieces: stateful operators and sinks that keep their results exact."""
