"""Structured Streaming jobs that update warehouse tables as files arrive.

Rows can arrive weeks late and must not be dropped, so there is no watermark, and Spark-managed state would grow
without bound. Each job therefore uses stored tables as its only state and merges micro-batches into them
idempotently, so replaying a micro-batch is safe.
"""
