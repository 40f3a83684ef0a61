"""tableguard: safe table changes and migration-script analysis on Spark.

The package snapshots tables before risky changes, applies migrations in order
with an audit trail, restores tables from their snapshots, reconciles declared
tables with catalog listings, and analyses whole corpora of migration scripts,
commits, audit logs and backup manifests as DataFrame jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
