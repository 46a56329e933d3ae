"""Readers and writers: snapshots, stored tables, bundles, text files and databases."""
