"""Schema definitions for raw feeds and warehouse tables: columns, keys, rules and relationships."""
