"""DataFrame-to-DataFrame operators: cleaning, integrity checks, reports and rules."""
