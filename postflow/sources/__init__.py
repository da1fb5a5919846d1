"""Readers and writers for the topic, the archive and the stored tables."""
