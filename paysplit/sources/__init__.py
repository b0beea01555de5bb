"""Readers and writers: the table catalogue, roster payloads, landed files."""
