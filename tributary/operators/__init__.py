"""DataFrame-to-DataFrame transforms for batch and streaming input."""
