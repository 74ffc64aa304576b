"""Readers for landed record files, catalog snapshots, feed batches and shards."""
