"""Readers and writers: catalogue tables, text files, saved stage outputs."""
