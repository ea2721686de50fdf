"""Statistical models of the panel, fitted from aggregates computed in Spark."""
