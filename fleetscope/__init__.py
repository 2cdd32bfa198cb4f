"""fleetscope: audit and change planning for a fleet of BI tenants, as Spark jobs.

Snapshots of tenant metadata (datasets, dataflows, cards, users, groups, row-level
policies, member exports and the dataflow run feed) are read as typed DataFrames that
cover every tenant at once.  Each report or plan is a pure DataFrame -> DataFrame
function, so Catalyst can prune, push down and choose join strategies for the whole job.
"""

__version__ = "0.1.0"
