"""Writers: sharded text, one file set per window, appendable tables."""
