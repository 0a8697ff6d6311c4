"""Inputs and outputs at the edges: schemas, table reads, ad-log decoding, catalog loads."""
