"""Readers and writers: the raw feed, export files, and the layered warehouse."""
