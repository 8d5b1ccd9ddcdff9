"""DataFrame-to-DataFrame jobs: TTL dedup and its reports, label-store cells,
posts and word counts."""
