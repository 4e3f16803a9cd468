"""Table operators over daily bars and text tokens, as DataFrame functions."""
