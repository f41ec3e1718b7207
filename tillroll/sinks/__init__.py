"""Writers for result tables, CSV reports and incrementally updated tables."""
