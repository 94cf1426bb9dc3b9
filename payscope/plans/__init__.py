"""Reports, summaries, merchant monitoring and the fraud model over enriched payments."""
