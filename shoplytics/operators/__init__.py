"""DataFrame-to-DataFrame analyses: categories, sessions and ad clicks."""
