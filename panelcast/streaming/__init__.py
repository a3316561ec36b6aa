"""Tables that are updated incrementally from batch loads and streaming micro-batches."""
