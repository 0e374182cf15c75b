"""Audits of resource inventories: tables with a ``type`` and JSON ``properties`` for each resource."""
