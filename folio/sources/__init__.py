"""Readers and writers: crawled pages, stored files, CSV, ragged CSV cells and keyed tables."""
