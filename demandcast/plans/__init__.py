"""Batch jobs. Each reads its inputs, composes operators and models, and writes tables under an output folder."""
