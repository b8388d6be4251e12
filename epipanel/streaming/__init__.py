"""Incremental and streaming maintenance of the panel, curves and metrics.

Every stateful job keeps its result in a ``CommittedTable`` (or an idempotent
per-batch folder) inside the shared checkpoint folder, so a stopped run is
resumed from its last commit without losing or double-counting rows.
"""
