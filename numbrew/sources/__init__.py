"""Readers: landing tables of text lines, plain text files and object stores."""
