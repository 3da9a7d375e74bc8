"""Structured Streaming jobs: the stage watched as a stream of landed file versions."""
