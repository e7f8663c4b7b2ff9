"""Readers for topics, JSON-lines dump folders, dictionary files and the tweet store."""
