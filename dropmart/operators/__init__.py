"""DataFrame-to-DataFrame operators: normalization, financials, marts, checks, profiles, merges."""
