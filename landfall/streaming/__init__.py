"""Structured Streaming jobs.

Each job takes a message stream and a checkpoint location, starts a query and returns it. With a trigger interval of
``None``, the query processes all available data and stops; with an interval such as ``"10 minutes"``, it keeps running.
In both modes a restarted job resumes from its checkpoint, and reprocessing a micro-batch is idempotent.
"""
