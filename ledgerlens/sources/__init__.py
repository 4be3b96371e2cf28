"""Readers and writers: archive tables, raw JSON files, keyed shards, CSV, pages."""
