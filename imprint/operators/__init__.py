"""DataFrame-to-DataFrame operators: duplicates, summaries, reports, feed reshapes, export."""
