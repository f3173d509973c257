"""Readers and writers: register, stored replies, cache, prefixes, zone layers."""
