"""Output sinks. All output is written to a hidden draft path and then renamed into place.

Writes are therefore atomic and idempotent, and published data is never overwritten or deleted.
Data replaced by a later write is archived under ``_superseded``.
"""
