"""DataFrame transformations and fitted models."""
