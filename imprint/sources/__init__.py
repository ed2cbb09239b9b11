"""Sources: table readers with explicit schemas and the HTTP thumbnail fetcher."""
