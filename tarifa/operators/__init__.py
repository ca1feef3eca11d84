"""DataFrame operators of the price-list pipeline, one module per stage."""
