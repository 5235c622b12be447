"""Jobs over the warehouse tables: each query function takes (spark, root)."""
