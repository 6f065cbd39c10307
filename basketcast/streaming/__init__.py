"""Streaming tables that are updated incrementally as orders, order lines and scores arrive.

Late data is never dropped: a user's events are ordered by order number rather than by timestamp, so there
is no watermark and state is retained indefinitely. Each stream stores its checkpoint next to its output
and resumes from it when restarted with the same output directory.
"""
