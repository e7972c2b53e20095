"""Forum analytics on Spark: lookups, relationship traversal, like and follow
metrics, reply-thread graphs, integrity checks and batch or streaming writes
over a question-and-answer forum's five tables."""

from agora.schema import Forum

__all__ = ["Forum"]
