"""DataFrame-to-DataFrame operators: rule evaluation, Gold metrics, reports, trends,
profiles, fault injection and incident digests."""
