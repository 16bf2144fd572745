"""Row-level feature transformations. All are shuffle-free and support streaming DataFrames."""
