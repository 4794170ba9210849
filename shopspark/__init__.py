"""shopspark: an online bookshop's data work as Spark jobs.

Reads answer every customer at once (one DataFrame per listing or document),
writes turn a table snapshot plus a log of requests into the next snapshot and
a table of rejected requests, and event flows run as Structured Streaming jobs
that agree with their batch twins.
"""

__version__ = "0.1.0"
