"""Topics of JSON ride messages, and the Structured Streaming jobs that consume them."""
