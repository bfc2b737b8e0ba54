"""Row-level text and numeric transformations applied to whole tables."""
