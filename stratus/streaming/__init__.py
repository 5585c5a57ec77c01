"""Structured Streaming jobs over landing folders of payloads and archive lines.

Every job reads a landing folder as a file stream, keeps its progress (and
any state) in a checkpoint folder on shared storage, and writes to a sink
with exactly-once file commits, so it can be stopped and restarted at any
point without losing or repeating rows. ``run_available`` processes what has
landed so far and stops, which is how scheduled refreshes drive them.
"""
