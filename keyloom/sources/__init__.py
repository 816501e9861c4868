"""Readers: stored tables, CSV exports, JSON envelopes, key lists, validation lists, protobuf files."""
