"""Structured Streaming jobs over the fetch log.

Each job reads a folder of response-log files as a stream with the declared schema,
keeps its progress in a checkpoint folder, writes with an exactly-once sink (a file sink,
or a foreachBatch writer that overwrites its own batch folder so a replayed batch leaves
no trace twice), and can be stopped and restarted at any point.
"""
