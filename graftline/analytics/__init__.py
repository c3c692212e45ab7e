"""Clinical analyses of the warehouse tables, implemented as DataFrame transformations."""
