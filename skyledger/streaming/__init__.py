"""Structured Streaming forms of the jobs.  Every query keeps its progress in
a checkpoint and writes through an idempotent sink, so a query stopped after
any micro-batch resumes without losing or repeating output."""
