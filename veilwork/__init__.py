"""veilwork: entitlement analytics and disclosure control as Spark DataFrame jobs.

Policy (role memberships, grants, the catalog and view lineage) is kept as data,
so a single job can answer "who may read what" for millions of principals or
logged requests.  Disclosure jobs audit data releases (record linkage,
functional-dependency inference, differencing of aggregates) and produce safer
ones (independent pseudonyms, small-group suppression, generalization, noise).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
