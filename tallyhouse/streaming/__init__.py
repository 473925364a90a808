"""Structured Streaming pipelines.

Corrections can arrive months late, so no watermark could safely evict state. The jobs therefore keep their state in
stored tables instead of executor memory, and merge each micro-batch with order-independent rules. The result does not
depend on batch boundaries, arrival order or restarts.
"""
