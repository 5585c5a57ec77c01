"""Readers and writers at the edges of the jobs: archives, observation files, payloads, CSV."""
