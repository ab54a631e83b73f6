"""DataFrame transformations. Most are lazy; those that reuse an expensive result checkpoint it eagerly."""
