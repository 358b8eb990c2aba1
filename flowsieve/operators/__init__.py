"""DataFrame transformations and fitted models, independent of input paths."""
