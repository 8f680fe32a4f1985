"""DataFrame transformations: profiling, features, splits, metrics and blending."""
