"""Readers and writers: result files, stored pages, odds captures, evaluation records."""
