"""Structured Streaming jobs.

Each job is a ``StreamJob``: ``start`` processes input files as they arrive, ``catch_up`` processes
the available data and stops, and ``read`` returns the stored result. No job sets a watermark, because
late data must never be dropped. The ``stream_*`` functions run ``catch_up`` on a data folder; rerunning
them with the same ``output`` processes only new data.
"""
