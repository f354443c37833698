"""Structured Streaming versions of staging, fact building and the running aggregates.

Raw feeds arrive as files in landing folders; each job reads them with a declared schema,
applies the same column expressions as the batch jobs, keeps its progress in a checkpoint
folder and writes exactly once to its output, so a stopped job resumes where it left off.
"""
