"""Readers and writers at the edges: topic, tables and document stores."""
