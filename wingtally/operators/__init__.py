"""DataFrame transformations. They are lazily evaluated unless a docstring says that they compute a result."""
