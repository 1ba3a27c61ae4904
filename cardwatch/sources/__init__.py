"""Readers of the raw feeds and source extracts, and the feed file catalog."""
