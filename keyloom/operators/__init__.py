"""DataFrame-in, DataFrame-out operators over organization records."""
