"""Structured Streaming jobs: each reads a table as a file stream, keeps its progress in
a checkpoint under the shared folder and writes to a sink that tolerates replays."""
