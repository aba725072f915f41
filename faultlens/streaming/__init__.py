"""Structured Streaming jobs. Each takes a source, a target and a checkpoint, from which it resumes on restart."""
