"""Read-only reports on a store and the impact of a repair. Each returns a DataFrame."""
