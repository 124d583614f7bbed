"""Model calls run on executors: person detection on frames, incident narratives.

Models are supplied by the caller as factories, built at most once per task,
and fed Arrow batches; the raw bytes are dropped before any shuffle.
"""
