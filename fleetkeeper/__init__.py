"""Spark jobs for operating a multi-tenant, multi-region database fleet.

The package migrates tenants between regions, sanitizes staging copies, evolves table schemas and
turns replication probes and logs into alerts and failover decisions.
"""

__version__ = "0.1.0"
