"""DataFrame-to-DataFrame transformations, independent of any specific source or sink."""
