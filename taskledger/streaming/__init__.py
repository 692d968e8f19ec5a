"""Structured Streaming jobs: the execution log, failure alerts, trigger gating and reconciliation.

Each job reads an unbounded input, writes to a sink with a checkpoint so it
resumes where it stopped after a failure or restart, and equals its batch
counterpart on timely input.
"""
