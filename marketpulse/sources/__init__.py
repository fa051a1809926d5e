"""Readers and writers: the shop's landed tables, archives and serving tables."""
