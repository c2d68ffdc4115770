"""DataFrame-to-DataFrame operators: cleaning, staging, marts, checks and graph work."""
