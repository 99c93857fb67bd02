"""Jobs kept current with Structured Streaming, restartable from their checkpoints."""
