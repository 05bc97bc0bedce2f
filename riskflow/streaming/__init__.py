"""Structured Streaming jobs: landing the topic, windowed velocity and batch scoring."""
