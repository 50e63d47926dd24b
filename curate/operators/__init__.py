"""DataFrame-to-DataFrame steps: cleanse, quality checks, enrichment and marts."""
