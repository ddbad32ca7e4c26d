"""DataFrame operators: ordering, packing, chunking, counting, logs, metrics, blobs, writers."""
