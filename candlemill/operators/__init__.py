"""DataFrame transformations. They don't write to warehouse tables and can be chained with `DataFrame.transform`."""
