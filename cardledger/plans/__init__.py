"""Jobs: each composes sources, operators and sinks into one runnable unit."""
