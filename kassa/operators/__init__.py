"""DataFrame operators: cleaning, reports, baskets, mining and graph analysis."""
