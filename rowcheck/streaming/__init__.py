"""Structured Streaming: landing NDJSON feeds into Bronze, validating on arrival,
and keeping Gold aggregates current from a Bronze stream.

Streams are stateless except for the Gold aggregates, which keep one state row
per group (date or store) and no watermark: a late event updates its own
earlier date however late it arrives. Every query is checkpointed, and every
sink is either Spark's exactly-once file sink or an idempotent rewrite of the
groups a micro-batch touched.
"""
