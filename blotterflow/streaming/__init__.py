"""Structured Streaming consumers.

A live source produces one batch per trigger. A consumer with a backlog, such as a stored table,
receives many batches in one trigger: it parses them together, then trains, logs and saves batch by
batch. A batch may also be split across any number of triggers. Its results are then recomputed and
supersede the earlier ones, so they never depend on trigger boundaries.
"""
