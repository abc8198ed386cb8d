"""Reports built on the staging layer for the hiring, finance, trust and identity teams."""
