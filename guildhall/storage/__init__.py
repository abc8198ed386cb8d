"""Storage layer: target environments, stored tables and the shared scratch folder."""
