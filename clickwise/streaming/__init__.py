"""Structured Streaming versions of the incremental jobs.

Each job takes a streaming DataFrame (usually ``spark.readStream`` over a folder
where files land), an output folder and a checkpoint folder. Per-key state lives
in Spark's state store and survives restarts through the checkpoint; every
micro-batch's output is published through commit records (``sources.outputs``),
so a batch that is replayed after a failure is read once.
"""
