"""Monitor the raw feed using fixed-size summaries."""
