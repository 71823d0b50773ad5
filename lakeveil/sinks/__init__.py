"""Sinks for protected data.

``Target`` is a plain directory with an optional external table that any engine can read; ``commit``
writes a target together with its quarantine outputs, and ``runs`` records the run history.
``BatchFolder`` writes each numbered batch exactly once. ``VersionedTable`` and ``KeyedTable``
replace stored rows atomically, so readers see either the old table or the new one.
"""
