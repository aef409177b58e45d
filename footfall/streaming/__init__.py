"""Streaming jobs that incrementally update stored tables as logs arrive.

Each is a `StreamJob`: give it a directory and a stream of lines, start it, and read its table at
any time. Results do not depend on micro-batch boundaries or on stops and restarts.
"""
