"""Individual pipeline steps, each runnable on its own to inspect its output."""
