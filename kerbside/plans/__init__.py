"""Composed jobs: cleaned-table bundles, features, dashboard, model, quality."""
