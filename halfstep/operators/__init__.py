"""DataFrame-to-DataFrame operators: decoding, as-of configuration, averaging, state."""
