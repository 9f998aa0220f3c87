"""Writers for published tables and bundles."""
