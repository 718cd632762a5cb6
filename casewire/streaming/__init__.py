"""Streaming jobs that update stored tables incrementally as input arrives.

Snapshots are amended weeks later and subscribers never expire, so no stream sets a watermark and
late data is never dropped. State is kept on disk, either in RocksDB or in the streams' own tables.
"""
