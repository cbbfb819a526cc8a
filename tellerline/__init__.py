"""Batch and streaming PySpark jobs for the back office of a multi-currency bank.

``plans`` and ``streaming`` contain the jobs, which handle I/O. ``operators`` implements their
logic as DataFrame transformations. ``scale`` and ``graphs`` provide the primitives that keep that
logic distributed under heavy key skew. ``llm`` is a separate package that prepares text
corpora for training.
"""

__version__ = "0.1.0"
